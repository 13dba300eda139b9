"""Built-in ML jobs over a data directory. All models are trained on the full extract only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.learning import forecast, price_model, recommendations, segments
from forecourt.schema import SALE_IDS
from forecourt.sources.data_folder import DataFolder


def unit_price_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the unit price of each sale in the delivery batches from historical sales."""
    data = DataFolder(spark, data_dir)
    predictions_df = price_model.fit_price_model(data.bronze()).predict(
        data.deliveries()
    )
    return predictions_df.select(*SALE_IDS, "revenue", "units_sold", "predicted_price")


def monthly_units_forecast(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Forecast a year's monthly units per make from earlier years, alongside the actuals."""
    return forecast.forecast_units(DataFolder(spark, data_dir).bronze(), year)


def dealer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dealers into four segments by sales volume and price level."""
    return segments.segment_dealers(DataFolder(spark, data_dir).bronze())


def dealer_model_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new car models per dealer and flag those it sold in the delivery batches."""
    data = DataFolder(spark, data_dir)
    recommendations_df = recommendations.recommend_models(data.bronze())
    return recommendations.with_sold_later(recommendations_df, data.deliveries())
