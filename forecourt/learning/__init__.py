"""Models trained on historical sales: pricing, demand, dealer segmentation and recommendations."""
