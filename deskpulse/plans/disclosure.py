"""What the anonymized view still gives away about client schools.

A token hides a school's name, but not its region, country and managers. If no
other school shares these facts, whoever knows them knows the token and with it
every ticket of the school.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.broadcast import bounded_broadcast
from deskpulse.session import materialize, store_rows

#: In the order in which they are published; the last is the first to be withheld.
SCHOOL_FACTS = ("region", "country", "regional_manager_name", "relationship_manager_name")
#: Columns that would name a product's clients or an agent.
WITHHELD_COLUMNS = ("product", "assigned_by", "assigned_to", "resolved_by")
SCHOOLS_TO_HIDE_AMONG = 5


class DisclosureError(RuntimeError):
    """A release would single out schools."""


def reidentification_risk(view: DataFrame) -> DataFrame:
    """Per combination of region, country and managers in the anonymized view:
    how many schools share it, their tickets, and whether it singles one out."""
    return view.filter(F.col("school_name").isNotNull()).groupBy(*SCHOOL_FACTS).agg(
        F.count_distinct("school_name").alias("schools"),
        F.count_distinct("issue_tracker").alias("tickets"),
    ).withColumn("singled_out", F.col("schools") == 1)


def _same(left: list[str], right: list[str]) -> Column:
    """NULL-safe equality of two lists of columns."""
    out = F.lit(True)
    for a, b in zip(left, right):
        out = out & F.col(a).eqNullSafe(F.col(b))
    return out


def publishable_facts(view: DataFrame, k: int = SCHOOLS_TO_HIDE_AMONG) -> DataFrame:
    """Per combination of facts (``known_*``), the facts that may be published.

    A combination that ``k`` schools share stays whole. The others lose the
    relationship manager, then the regional manager, then the country, until
    ``k`` of the schools still left share what remains; else they lose all. The
    work is done on one row per school and combination, never on events.
    """
    known = [f"known_{fact}" for fact in SCHOOL_FACTS]
    left = materialize(view.filter(F.col("school_name").isNotNull()).select(
        *[F.col(fact).alias(name) for fact, name in zip(SCHOOL_FACTS, known)], "school_name").distinct())
    done = []
    for published in range(len(SCHOOL_FACTS), 0, -1):
        kept = known[:published]
        counts = left.groupBy(*[F.col(name).alias(f"_{name}") for name in kept]).agg(F.count_distinct("school_name").alias("_schools"))
        judged = materialize(left.join(counts, _same(kept, [f"_{name}" for name in kept])).select(*left.columns, "_schools"))
        facts = [F.col(name) if name in kept else F.lit(None).cast("string") for name in known]
        done.append(judged.filter(F.col("_schools") >= k).select(*known, *[f.alias(fact) for f, fact in zip(facts, SCHOOL_FACTS)]).distinct())
        left = judged.filter(F.col("_schools") < k).drop("_schools")
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def public_release(view: DataFrame, k: int = SCHOOLS_TO_HIDE_AMONG) -> DataFrame:
    """The anonymized view with only those facts about schools that at least
    ``k`` schools share, and without products and agent numbers.

    Rows without a school lose all four facts. The county goes with the country.
    """
    known = [f"known_{fact}" for fact in SCHOOL_FACTS]
    facts = bounded_broadcast(materialize(publishable_facts(view, k).withColumnsRenamed({fact: f"_{fact}" for fact in SCHOOL_FACTS})))
    joined = view.join(facts, F.col("school_name").isNotNull() & _same(list(SCHOOL_FACTS), known), "left")
    published = {fact: F.col(f"_{fact}") for fact in SCHOOL_FACTS} | {"county": F.when(F.col("_country").isNotNull(), F.col("county"))}
    return joined.select(*[published.get(c, F.col(c)).alias(c) for c in view.columns if c not in WITHHELD_COLUMNS])


def check_release(release: DataFrame, k: int = SCHOOLS_TO_HIDE_AMONG) -> None:
    """Fail if fewer than ``k`` schools share a published combination of facts."""
    told = F.coalesce(*[F.col(fact) for fact in SCHOOL_FACTS]).isNotNull()
    exposed = release.filter(told).groupBy(*SCHOOL_FACTS).agg(F.count_distinct("school_name").alias("schools")).filter(F.col("schools") < k).count()
    if exposed:
        raise DisclosureError(f"{exposed} combinations of facts are shared by fewer than {k} schools; nothing was published")


def publish(view: DataFrame, folder: str, k: int = SCHOOLS_TO_HIDE_AMONG) -> DataFrame:
    """Write the release to ``folder``, which must not exist yet, once it has
    passed :func:`check_release`, and return it."""
    release = store_rows(public_release(view, k))
    check_release(release, k)
    release.write.parquet(folder)
    return view.sparkSession.read.schema(release.schema).parquet(folder)
