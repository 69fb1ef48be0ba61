"""Parsing of season codes such as ``F7`` (fall 2017)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps the first letter of a season code to the season name.
SEASON_LETTERS = {
    "C": "basic",
    "F": "fall",
    "H": "winter",
    "U": "summer",
    "S": "spring",
}
SPECIAL = "special"
STATUSES = ("current", "aged", SPECIAL)


def season_name(code_col: str = "season_code") -> Column:
    """Map a code to its season name: ``NA`` if empty, ``special`` if null or unknown."""
    name_expr = F.when(F.col(code_col) == "", "NA")
    for letter, season in SEASON_LETTERS.items():
        name_expr = name_expr.when(F.col(code_col).startswith(letter), season)
    return name_expr.otherwise(SPECIAL)


def season_year(code_col: str = "season_code") -> Column:
    """Return the year (2012 to 2019) of a valid code, otherwise 0. Basics are numbered one year ahead."""
    year_suffix = F.substring(code_col, 2, 2).try_cast("int")
    return (
        F.when(F.col(code_col).rlike(r"\A[FHUS][2-9]\z"), year_suffix + 2010)
        .when(F.col(code_col).rlike(r"\AC([3-9]|10)\z"), year_suffix + 2009)
        .otherwise(0)
    )


def season_status(year: Column) -> Column:
    """Classify a row as current, aged or special as of ``year``, using ``season`` and ``season_year``."""
    age_status = F.when(year <= F.col("season_year"), "current").otherwise("aged")
    return F.when(F.col("season") != SPECIAL, age_status).otherwise(SPECIAL)
