"""Year range configuration for each feed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Periods:
    """The start year of each feed, and the open year, for which only monthly permit files exist so far.

    With ``stop_at_missing_month``, a month with no permit file excludes the remaining months of that year.
    ``population_variables`` maps each population variable to its year. By default, ``tspop10_cy`` and its
    successors map to the years from 2010 onward, and ``totpop_cy`` maps to the open year.
    """

    housing_from: int = 2014
    labor_from: int = 2012
    monthly_permits_from: int = 2014
    annual_permits_from: int = 2003
    open_year: int = 2020
    stop_at_missing_month: bool = True
    population_variables: Mapping[str, int] | None = None

    @property
    def population_years(self) -> Mapping[str, int]:
        """The mapping from each demographic population variable to its year."""
        history = {
            f"tspop{year % 100}_cy": year for year in range(2010, self.open_year)
        }
        return self.population_variables or history | {"totpop_cy": self.open_year}

    @property
    def monthly_permit_years(self) -> range:
        """The years loaded from monthly permit files, including the open year."""
        return range(self.monthly_permits_from, self.open_year + 1)

    @property
    def permit_report_years(self) -> dict[str, range]:
        """The years in the yearly permit report, keyed by source file type (``monthly`` or ``annual``)."""
        return {
            "monthly": range(self.open_year, self.open_year + 1),
            "annual": self.closed_years,
        }

    @property
    def closed_years(self) -> range:
        """The years reported from annual permit files."""
        return range(self.annual_permits_from, self.open_year)


DEFAULT_PERIODS = Periods()
