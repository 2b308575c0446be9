from datetime import datetime, timedelta
from pathlib import Path

import pytest

from clickloom import Funnel, FunnelStep, SessionRules
from clickloom.analytics.configured import get_validated_funnel
from clickloom.config import SIGNUP_FUNNEL
from clickloom.jobs import Options
from clickloom.plans.staging import EVENTS_FACT, USERS_DIM, StagingSettings


@pytest.mark.parametrize(
    ("records", "problem"),
    [
        ([], "at least one step"),
        ([{}], "event name"),
        ([{"event_name": "", "funnel_position": 1}], "event name"),
        ([{"event_name": "view"}], "position"),
        ([{"event_name": "view", "funnel_position": 0}], "position"),
        ([{"event_name": "view", "funnel_position": "1"}], "position"),
        (
            [
                {"event_name": "view", "funnel_position": 1},
                {"event_name": "view", "funnel_position": 2},
            ],
            "twice",
        ),
    ],
)
def test_invalid_funnel_is_rejected(records, problem):
    with pytest.raises(ValueError, match=problem):
        Funnel.from_records(records)


def test_funnel_positions_allow_duplicates_and_gaps():
    funnel = Funnel(
        (
            FunnelStep("pay", 5, is_conversion=True),
            FunnelStep("card", 1),
            FunnelStep("tip", 1),
        ),
        "at_",
    )
    assert (funnel.positions, funnel.columns, funnel.conversion_names) == (
        [1, 5],
        ["at_1", "at_5"],
        ["pay"],
    )


@pytest.mark.parametrize(
    ("positions", "start"),
    [([1, 2, 3, 4], 2), ([1, 5, 9], 5), ([1, 1, 3], 1), ([4], 4)],
)
def test_funnel_starts_at_second_position_unless_it_is_the_conversion(positions, start):
    steps = (
        FunnelStep(f"event {n}", position, position == positions[-1])
        for n, position in enumerate(positions)
    )
    assert Funnel(tuple(steps)).start_position == start


def test_funnel_can_be_loaded_from_catalog(awkward):
    assert get_validated_funnel(awkward.funnel_steps(), "signup") == SIGNUP_FUNNEL
    with pytest.raises(ValueError, match="no funnel"):
        get_validated_funnel(awkward.funnel_steps(), "Signup")


def test_session_timeouts_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        SessionRules(other_gap=timedelta(0))


@pytest.mark.parametrize(
    ("settings", "problem"),
    [
        ({"tables": (EVENTS_FACT, "orders")}, "unknown"),
        ({"tables": (USERS_DIM,)}, "watermark"),
        ({"rules": SessionRules(id_includes_source=False)}, "collide"),
    ],
)
def test_invalid_staging_settings_are_rejected(settings, problem):
    with pytest.raises(ValueError, match=problem):
        StagingSettings(**settings)


def test_options_are_read_from_toml():
    options = Options.from_toml("""
        environment = "prod"
        first_load = 2024-02-01T06:00:00
        rules = { web_gap_minutes = 45, attribute_to_look_forward = true }
        funnel = { prefix = "at_", steps = [{ event_name = "pay", funnel_position = 2, is_conversion = true }] }
        """)
    assert options == Options(
        environment="prod",
        first_load=datetime(2024, 2, 1, 6),
        rules=SessionRules(
            web_gap=timedelta(minutes=45), attribute_to_look_forward=True
        ),
        funnel=Funnel((FunnelStep("pay", 2, is_conversion=True),), "at_"),
    )


def test_unknown_setting_is_rejected():
    with pytest.raises(ValueError, match="web_gaps"):
        Options.from_toml("rules = { web_gaps_minutes = 45 }")


def test_example_settings_match_defaults():
    example_path = Path(__file__).parents[1] / "examples" / "settings.toml"
    assert Options.from_toml(example_path.read_text(encoding="utf-8")) == Options()
