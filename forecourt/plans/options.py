"""Configuration options for loads."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LoadOptions:
    """Options that control merging and surrogate key assignment.

    strict: raise AmbiguousMergeError when multiple source rows match one target row, instead of
        writing them to a side output and continuing.
    null_safe: match ids with null-safe equality, so that reruns insert no null-id members.
    dense_keys: assign new members consecutive, deterministic keys, at the cost of a sort.
    counted: write the merge's row counts to the side output 'counts'.
    """

    strict: bool = False
    null_safe: bool = False
    dense_keys: bool = False
    counted: bool = False


DEFAULT_OPTIONS = LoadOptions()
