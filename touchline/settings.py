"""Business settings shared by all jobs."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

UNKNOWN = "unknown"
WINDOW_DAYS = 40

# Each digit pattern in the exports maps to exactly one date format. Slash-separated dates are month-first.
DATE_FORMATS = {
    "9999-99-99": "yyyy-MM-dd",
    "99.99.9999": "dd.MM.yyyy",
    "99/99/9999": "MM/dd/yyyy",
}

# Maps lowercase contract status variants to their canonical status.
STATUS_SYNONYMS = {"aktiv": "active"}

# The documented contract statuses, marketing channels, products and Austrian states.
STATUSES = ("active", "pending", "cancelled")
CHANNELS = ("google", "newsletter", "direct")
VERTICALS = ("auto", "haushalt", "leben")
REGIONS = (
    "Burgenland",
    "Kaernten",
    "Niederoesterreich",
    "Oberoesterreich",
    "Salzburg",
    "Steiermark",
    "Tirol",
    "Vorarlberg",
    "Wien",
)


@dataclass(frozen=True)
class Settings:
    """Business settings that can be configured without code changes.

    ``window_days`` sets the attribution lookback window, the inactivity gap that ends a journey and the age
    at which a lead can no longer convert.
    """

    window_days: int = WINDOW_DAYS
    date_formats: Mapping[str, str] = field(default_factory=DATE_FORMATS.copy)
    status_synonyms: Mapping[str, str] = field(default_factory=STATUS_SYNONYMS.copy)

    def __post_init__(self) -> None:
        if self.window_days < 0:
            raise ValueError(
                f"window_days must not be negative, got {self.window_days}"
            )

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> Settings:
        return cls(**json.loads(text))


DEFAULTS = Settings()
