from datetime import date

import pytest

from shelfsmith.settings import BASICS, DEFAULTS, Period, Settings


def test_toml_overrides_only_specified_keys():
    settings = Settings.from_toml(
        """
        chain.joint_divisions = [[12, 24], [41, 43]]
        [season]
        sales.last = 2018-01-31
        """,
        BASICS,
    )
    assert settings.chain.joint_divisions == ((12, 24), (41, 43))
    assert settings.season.sales == Period(BASICS.sales.first, date(2018, 1, 31))
    assert (settings.season.codes, settings.history) == (BASICS.codes, DEFAULTS.history)


@pytest.mark.parametrize(
    "text",
    [
        "colour = 1",
        "chain = 1",
        "chain.web = 1",
        "choice.method = 'best'",
        "season.sales.last = 2001-01-01",
        "season.codes = 'F7'",
        "season.name = '../fw'",
        "candidates.top_members = '5'",
    ],
)
def test_rejects_invalid_settings(text):
    with pytest.raises(ValueError):
        Settings.from_toml(text)
