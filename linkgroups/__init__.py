"""Connected components and identity-graph reports on Spark DataFrames."""

from linkgroups.plans.components import RoundLimitExceeded, connected_components

__all__ = ["RoundLimitExceeded", "connected_components"]
