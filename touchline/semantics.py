"""The two rule sets for building journeys and reports."""

from enum import Enum


class Semantics(str, Enum):
    """The attribution rule set to apply.

    ``SPEC`` is the default. A journey contains the sessions before its order, each session's cost
    is counted once, and attributed revenue is credit times order revenue.

    ``CODED`` preserves the legacy rules, for teams that must match reports they have already
    delivered. A journey contains all of the user's sessions in a time range, cost is charged once
    per credit, credit is averaged, and "revenue" is credit times cost.
    """

    SPEC = "spec"
    CODED = "coded"
