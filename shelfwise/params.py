"""Planning parameters shared by every plan operator."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class PlanParams:
    """Options of one planning run.

    ``as_of_date`` None means "the latest sale date, else today".  Day counts are whole days.
    ``limit`` 0 keeps all report rows.  ``skus`` None keeps all SKUs.  ``marketplace`` and
    ``country`` narrow demand and profit only; stock, purchases and promotions stay global.
    """

    as_of_date: dt.date | None = None
    lookback_days: int = 60
    target_days: int = 45
    safety_days: int = 14
    lead_time_days: int = 30
    top: int = 30
    limit: int = 0
    skus: tuple[str, ...] | None = None
    marketplace: str | None = None
    country: str | None = None
    include_healthy: bool = False
    protected_skus: tuple[str, ...] = field(default_factory=tuple)

    def __post_init__(self) -> None:
        if self.lookback_days <= 0:
            raise ValueError("lookback_days must be positive")
        for name in ("target_days", "safety_days", "lead_time_days", "limit"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")
        if self.top <= 0:
            raise ValueError("top must be positive")
        if isinstance(self.as_of_date, str):
            object.__setattr__(self, "as_of_date", dt.date.fromisoformat(self.as_of_date))
        if self.skus is not None:
            object.__setattr__(self, "skus", tuple(self.skus))
        if self.marketplace == "":
            object.__setattr__(self, "marketplace", None)
        if self.country == "":
            object.__setattr__(self, "country", None)

    @property
    def horizon_days(self) -> int:
        """Demand days used by the promotion horizon and the fallback maximum stock days."""
        return self.lead_time_days + self.target_days + self.safety_days

    def with_(self, **changes) -> "PlanParams":
        return replace(self, **changes)
