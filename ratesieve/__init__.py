"""Profile, clean, repair and report daily exchange-rate quotes on Apache Spark."""

from ratesieve.policy import CleaningPolicy, LabelRule, OutlierRule
from ratesieve.session import build_session

__all__ = ["CleaningPolicy", "LabelRule", "OutlierRule", "build_session"]
