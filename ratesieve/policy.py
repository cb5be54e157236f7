"""Business rules for filtering, normalizing and repairing quotes."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from ratesieve.schema import RATES

SUNDAY = 1
SATURDAY = 7
WEEKEND = (SATURDAY, SUNDAY)

MATCH_KINDS = ("equals", "contains")
IQR_MULTIPLE = Decimal("1.5")


@dataclass(frozen=True)
class LabelRule:
    """Replace an entire label that equals or contains a literal string (case-insensitive)."""

    match_kind: str
    match_text: str
    new_label: str

    def __post_init__(self) -> None:
        if self.match_kind not in MATCH_KINDS:
            raise ValueError(
                f"match_kind must be one of {MATCH_KINDS}, not {self.match_kind!r}"
            )

    def matches(self, label: str) -> bool:
        """Return whether the rule matches ``label``, which must be uppercase."""
        text = self.match_text.upper()
        return label == text if self.match_kind == "equals" else text in label


# Corrections for known misspellings of currency labels, applied in order.
SPELLING_RULES = (
    LabelRule("equals", "DANISH KRONA", "DANISH KRONE"),
    LabelRule("equals", "DANISH KRONER", "DANISH KRONE"),
    LabelRule("contains", "POUND", "POUND STERLING"),
    LabelRule("contains", "EURO", "EURO"),
    LabelRule("contains", "SDR", "SDR"),
    LabelRule("contains", "SWISS", "SWISS FRANC"),
)

# Currencies and years with too few quotes to analyse.
SPARSE_CURRENCIES = ("JAPANESE YEN", "POESO", "NAIRA")
SPARSE_YEARS = (2001,)


@dataclass(frozen=True)
class CleaningPolicy:
    """Filtering and normalization settings for the cleaning pipeline.

    ``as_of`` is the extract date. It has no default, so results never depend on the system clock.
    Weekdays run from 1 (Sunday) to 7 (Saturday). ``dropped_currencies`` must match the output of
    the label rules: trimmed and uppercase.
    """

    as_of: date
    closed_weekdays: tuple[int, ...] = (SUNDAY,)
    label_rules: tuple[LabelRule, ...] = SPELLING_RULES
    dropped_currencies: tuple[str, ...] = SPARSE_CURRENCIES
    dropped_years: tuple[int, ...] = SPARSE_YEARS


@dataclass(frozen=True)
class OutlierRule:
    """Criteria for flagging a quote as a data entry error. Both conditions must hold.

    A ``tested`` measure lies more than ``iqr_multiple`` interquartile ranges outside its
    quartiles, and any of the ``measures`` is at least ``tolerance`` from their mean. A real market
    move shifts the measures together, so it fails the second condition and is not flagged.
    """

    tested: tuple[str, ...] = RATES
    measures: tuple[str, ...] = RATES
    iqr_multiple: Decimal = IQR_MULTIPLE
    tolerance: Decimal = Decimal(1)


ANY_RATE = OutlierRule()
CENTRAL_RATE_ONLY = OutlierRule(tested=("central_rate",))
