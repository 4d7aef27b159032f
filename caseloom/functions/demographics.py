"""Age groups, the senior age threshold and the two recorded gender codes."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class AgeBand(NamedTuple):
    """A labelled age range with inclusive bounds. ``oldest=None`` means no upper bound."""

    label: str
    youngest: int
    oldest: int | None = None

    def holds(self, age: Column) -> Column:
        if self.oldest is None:
            return age >= self.youngest
        return age.between(self.youngest, self.oldest)


# Age groups used in reports. Any other age, including null, is labelled DEFAULT_AGE_GROUP.
AGE_BANDS = (
    AgeBand("30-40", 30, 40),
    AgeBand("41-50", 41, 50),
    AgeBand("51-60", 51, 60),
    AgeBand("61-70", 61, 70),
    AgeBand("70+", 71),
)
DEFAULT_AGE_GROUP = "minors"
SENIOR_AGE = 60
MAX_PLAUSIBLE_AGE = 120

MALE = "M"
FEMALE = "F"
GENDERS = (MALE, FEMALE)


def age_group(
    age: Column, bands: Sequence[AgeBand] = AGE_BANDS, default: str = DEFAULT_AGE_GROUP
) -> Column:
    """Return the label of the first band that contains ``age``, or ``default`` if none does."""
    return F.coalesce(
        *(F.when(band.holds(age), band.label) for band in bands), F.lit(default)
    )


def is_senior(age: Column, threshold: int = SENIOR_AGE) -> Column:
    """Return whether ``age`` is non-null and at least ``threshold``. The result is never null."""
    return age.isNotNull() & (age >= threshold)


def senior_label(age: Column, threshold: int = SENIOR_AGE) -> Column:
    """Return ``Y`` for seniors and ``N`` otherwise."""
    return F.when(is_senior(age, threshold), "Y").otherwise("N")


def is_plausible_age(age: Column) -> Column:
    return age.between(0, MAX_PLAUSIBLE_AGE)


def birth_year(age: Column, as_of_date: Column) -> Column:
    """Estimate the birth year from ``age`` to within one year, as a long to avoid overflow."""
    return F.year(as_of_date).cast("long") - age
