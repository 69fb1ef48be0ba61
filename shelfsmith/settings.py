"""Business rules: the codes, periods and thresholds that the operators apply.

Everything is a frozen dataclass. Derive a variant with ``dataclasses.replace``, or read overrides
from a TOML file with ``Settings.from_toml``.
"""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import date
from typing import Any


@dataclass(frozen=True)
class Period:
    """A span of days, both ends included. Without ``last`` it never ends."""

    first: date
    last: date | None = None

    def __post_init__(self) -> None:
        if self.last is not None and self.last < self.first:
            raise ValueError(
                f"period ends on {self.last}, before it starts on {self.first}"
            )


@dataclass(frozen=True)
class ChainConfig:
    """Codes by which the warehouse tells the chain's merchandise sales from everything else."""

    code: str = "S"
    sale_type: str = "S"
    retail_formats: tuple[str, ...] = ("A", "B", "C", "D", "M")
    # Unassigned articles and services.
    non_merchandise_divisions: tuple[int, ...] = (0, 79)
    apparel_units: tuple[int, ...] = (101, 102, 103, 104, 105)
    # Regular and promotional sales, as opposed to clearance.
    regular_statuses: tuple[str, ...] = ("R", "P")
    promotion_status: str = "P"
    clearance_status: str = "C"
    web_store: int = 9300
    # Divisions that share shelves and are therefore modelled as one group.
    joint_divisions: tuple[tuple[int, ...], ...] = ((41, 43),)


@dataclass(frozen=True)
class HistoryConfig:
    """The merchandise and periods from which weekly store ranges are reconstructed."""

    fiscal_year: int = 2017
    # The clothing group, in scope when it reaches a business unit named with one of the words.
    group_no: int = 803
    unit_name_words: tuple[str, ...] = ("APPAREL", "TOOL", "HOME")
    receipts: Period = Period(date(2017, 1, 29), date(2018, 1, 27))
    stock: Period = Period(date(2017, 2, 5), date(2018, 2, 3))
    sales: Period = Period(date(2017, 1, 1))
    purchases: Period = Period(date(2017, 1, 2))
    # Whether sales and receipts, like stock, prove that a product was carried only in fiscal_year.
    only_fiscal_year: bool = False


@dataclass(frozen=True)
class ElasticityConfig:
    """The data and the week windows that price elasticities are fitted on."""

    sales: Period = Period(date(2017, 4, 2), date(2018, 3, 30))
    prices: Period = Period(date(2017, 4, 1), date(2018, 3, 31))
    min_priced_weeks: int = 30
    min_window_weeks: int = 4
    # Windows use calendar weeks after this one, and by default not a class's last, unfinished week.
    after_week: int = 201600
    include_last_week: bool = False


@dataclass(frozen=True)
class Season:
    """A selling season: its products' season codes and the periods that give evidence on them."""

    name: str
    codes: tuple[str, ...]
    sales: Period
    supply: Period
    # The season's label in the tables season_store_members and so on; empty for those without the prefix.
    look_alikes: str = ""

    def __post_init__(self) -> None:
        for word in (self.name, self.look_alikes or self.name):
            if not word.isidentifier():
                raise ValueError(
                    f"a season names folders, so it needs a plain word, not {word!r}"
                )


FALL_WINTER = Season(
    name="fw",
    codes=("H7", "F7"),
    sales=Period(date(2017, 5, 1), date(2017, 12, 30)),
    supply=Period(date(2017, 1, 1), date(2017, 12, 31)),
)
SPRING_SUMMER = Season(
    name="ss",
    codes=("S7", "U7"),
    sales=Period(date(2017, 1, 1), date(2017, 8, 31)),
    supply=Period(date(2016, 9, 1), date(2017, 8, 31)),
    look_alikes="ss",
)
BASICS = Season(
    name="basic",
    codes=("C7", "C8", "C9"),
    sales=Period(date(2017, 4, 1), date(2018, 3, 31)),
    supply=Period(date(2017, 4, 1), date(2018, 3, 31)),
    look_alikes="basic",
)
SEASONS = {season.name: season for season in (FALL_WINTER, SPRING_SUMMER, BASICS)}


@dataclass(frozen=True)
class CandidateRules:
    """How products that a store could introduce are found."""

    top_members: int = 15_000
    neighbours: int = 10
    # A store that ever held this many units has already tried the product.
    tried_on_hand: int = 6


@dataclass(frozen=True)
class ChoiceRules:
    """How a range is chosen from its candidates."""

    # "greedy" weighs a candidate against every earlier pick, "seed" only against the first.
    method: str = "greedy"
    # Ranges with more candidates than this are picked in passes of this many products.
    picks_per_pass: int = 50_000

    def __post_init__(self) -> None:
        if self.method not in ("greedy", "seed"):
            raise ValueError(
                f"choice method must be 'greedy' or 'seed', not {self.method!r}"
            )
        if self.picks_per_pass < 1:
            raise ValueError("picks_per_pass must be positive")


@dataclass(frozen=True)
class PreferenceRules:
    """How the choice model is fitted and used."""

    # The share of interested members who buy from today's range. Tills do not show it, so it is assumed.
    capture: float = 0.5
    # The fit ends when no appeal moves by more than this share, and fails if that takes too many steps.
    tolerance: float = 0.001
    max_steps: int = 1000

    def __post_init__(self) -> None:
        if not 0 < self.capture <= 1:
            raise ValueError(
                f"capture must lie above 0 and not above 1, unlike {self.capture}"
            )


# The JSON kinds that an attribute can be declared as, and the types of their columns.
ATTRIBUTE_TYPES = {
    "integer": "bigint",
    "number": "double",
    "text": "string",
    "flag": "boolean",
}


@dataclass(frozen=True)
class WebRules:
    """The attributes that the web store's events carry, each as its name and one of ``ATTRIBUTE_TYPES``."""

    required: tuple[tuple[str, str], ...] = (("k", "integer"),)
    optional: tuple[tuple[str, str], ...] = ()

    def __post_init__(self) -> None:
        for name, kind in self.required + self.optional:
            if kind not in ATTRIBUTE_TYPES:
                raise ValueError(
                    f"{name} must be one of {', '.join(ATTRIBUTE_TYPES)}, not {kind!r}"
                )


@dataclass(frozen=True)
class Settings:
    """All rules of one run."""

    chain: ChainConfig = ChainConfig()
    history: HistoryConfig = HistoryConfig()
    elasticity: ElasticityConfig = ElasticityConfig()
    season: Season = FALL_WINTER
    candidates: CandidateRules = CandidateRules()
    choice: ChoiceRules = ChoiceRules()
    preferences: PreferenceRules = PreferenceRules()
    web: WebRules = WebRules()

    def for_season(self, name: str) -> "Settings":
        """The same rules for one of the ``SEASONS``."""
        if name not in SEASONS:
            raise ValueError(
                f"the season must be one of {', '.join(SEASONS)}, not {name!r}"
            )
        return replace(self, season=SEASONS[name])

    @classmethod
    def from_toml(cls, text: str, season: Season = FALL_WINTER) -> "Settings":
        """The defaults for ``season``, overridden by TOML tables named like the fields."""
        return _apply_overrides(cls(season=season), tomllib.loads(text))


DEFAULTS = Settings()


def _apply_overrides(current: Any, change: Any) -> Any:
    if not is_dataclass(current):
        value = (
            tuple(_apply_overrides(None, item) for item in change)
            if isinstance(change, list)
            else change
        )
        if current is not None and type(value) is not type(current):
            raise ValueError(f"expected a value like {current!r}, not {change!r}")
        return value
    if not isinstance(change, Mapping):
        raise ValueError(
            f"{type(current).__name__} needs a table of settings, not {change!r}"
        )
    if unknown := change.keys() - {field.name for field in fields(current)}:
        raise ValueError(
            f"{type(current).__name__} has no setting {', '.join(sorted(unknown))}"
        )
    return replace(
        current,
        **{
            name: _apply_overrides(getattr(current, name), change[name])
            for name in change
        },
    )
