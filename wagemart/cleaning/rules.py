"""Business rules for a load. Country name mappings are defined in the `country_aliases` table."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for name overrides, exclusions and outlier trimming.

    Attributes:
        master_names: Name overrides for the country master table, by country code. The table lists
            North Korea's code under a name that other sources use for South Korea.
        excluded_places: Raw country answers to exclude because they are not in the master table.
        excluded_cost_rows: Raw country names to exclude from the cost table.
        trim_percents: The inclusive range of pay percentiles to retain.
    """

    master_names: Mapping[str, str] = field(
        default_factory=lambda: {"PRK": "North Korea"}
    )
    excluded_places: tuple[str, ...] = ("Nomadic", "Kosovo")
    excluded_cost_rows: tuple[str, ...] = ("Kosovo (Disputed Territory)",)
    trim_percents: tuple[float, float] = (1, 99)

    def __post_init__(self) -> None:
        low, high = self.trim_percents
        if not 0 <= low <= high <= 100:
            raise ValueError(
                f"trim_percents must rise within 0..100, not {self.trim_percents}"
            )


DEFAULT_RULES = CleaningRules()
