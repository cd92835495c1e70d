"""What a release tells about schools, on small views made up for the test."""

import pytest
from deskpulse.plans.disclosure import SCHOOL_FACTS, DisclosureError, check_release, public_release, publish, reidentification_risk

COLUMNS = "event_id bigint, issue_tracker bigint, product string, school_name string, county string, " + ", ".join(f"{fact} string" for fact in SCHOOL_FACTS)


def _view(spark, schools):
    """Two events of one ticket for each school, given as (name, facts)."""
    return spark.createDataFrame([(2 * n + i, n, "P", name, "c", *facts) for n, (name, facts) in enumerate(schools) for i in (0, 1)], COLUMNS)


SCHOOLS = [
    ("S1", ("north", "A", "m", "r")), ("S2", ("north", "A", "m", "r")),  # whole
    ("S3", ("north", "A", "m", "x")), ("S4", ("north", "A", "m", None)),  # without the relationship manager
    ("S5", ("north", "B", "n", "r")), ("S6", ("north", "C", "n", "r")),  # the region only
    ("S7", ("south", None, None, None)),  # alone
    (None, ("north", "A", "m", "r")),
]


def test_facts_are_withheld_until_enough_schools_share_them(spark):
    rows = public_release(_view(spark, SCHOOLS), k=2).collect()
    assert len(rows) == 2 * len(SCHOOLS) and "product" not in rows[0]
    told = {r.school_name: tuple(r[fact] for fact in SCHOOL_FACTS) for r in rows}
    assert told == {
        "S1": ("north", "A", "m", "r"), "S2": ("north", "A", "m", "r"),
        "S3": ("north", "A", "m", None), "S4": ("north", "A", "m", None),
        "S5": ("north", None, None, None), "S6": ("north", None, None, None),
        "S7": (None,) * 4, None: (None,) * 4,
    }
    assert all((r.county is None) == (r.country is None) for r in rows)


def test_nothing_is_published_that_singles_a_school_out(spark, tmp_path):
    view = _view(spark, SCHOOLS)
    with pytest.raises(DisclosureError):
        check_release(view.filter("school_name is not null"), k=2)
    folder = str(tmp_path / "release")
    assert publish(view, folder, k=2).count() == 2 * len(SCHOOLS)
    assert publish(view.limit(0), str(tmp_path / "empty"), k=2).count() == 0


def test_risk_counts_schools_and_tickets(spark):
    rows = {tuple(r[fact] for fact in SCHOOL_FACTS): (r.schools, r.tickets, r.singled_out) for r in reidentification_risk(_view(spark, SCHOOLS)).collect()}
    assert rows[("north", "A", "m", "r")] == (2, 2, False) and rows[("south", None, None, None)] == (1, 1, True)
    assert len(rows) == 6
