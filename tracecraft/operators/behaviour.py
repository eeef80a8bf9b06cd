"""Tells an administrator's routine from an adversary's work, by what hosts show in a day.

What a host's alerts show in one day is a set of traits: the kinds of alert, how many
kinds there are, and how many the host had never shown before. Alerts are of one kind if
they name the same techniques, as those of one rule do. Days are taken to be of two
sorts, each with a chance of its own for every trait. Nobody has to label days: the
chances are fitted to past alerts by expectation maximisation. Administrators repeat few
kinds of work; an adversary has to do many in a short time. So the sort with more traits
on a day is the adversary's.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracecraft.functions.text import host_prefix
from tracecraft.functions.time import utc_date
from tracecraft.session import materialize

#: Numbers of kinds, of new ones, and of tactics in a day that count as a trait.
LEVELS = {"kinds": (2, 3, 5), "new_kinds": (1, 2, 3), "tactics": (3, 5, 7)}
PASSES = 50
#: The fit ends once no chance moves by more than this.
SETTLED = 1e-4
#: Days of each sort, with and without each trait, that are assumed before any is seen.
PRIOR_DAYS = 0.5


def host_days(alerts: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """``(host, event_date, n_alerts, kinds, n_new, traits)`` of every host and day with alerts.

    ``alerts`` and ``before`` have ``host, ts, tactics, techniques``; days of ``before``
    only tell which kinds of alert a host had shown by then. On a host's very first day
    none counts as new. Hosts go by their short name in lower case. Alerts without
    techniques are of no kind, and those without a host or time are left out.
    """
    wanted = ["host", "ts", "tactics", "techniques"]
    rows = alerts.select(*wanted, F.lit(1).alias("asked"))
    if before is not None:
        rows = rows.unionByName(before.select(*wanted, F.lit(0).alias("asked")))
    kind = F.array_join(F.array_sort(F.transform("techniques", F.trim)), ", ")
    shown = (
        rows.where("host is not null and ts is not null")
        .groupBy(F.lower(host_prefix("host")).alias("host"), utc_date("ts").alias("event_date"), F.when(kind != "", kind).alias("kind"))
        .agg(F.sum("asked").alias("n"), F.flatten(F.collect_set("tactics")).alias("tactics"))
    )
    first_shown = F.min("event_date").over(Window.partitionBy("host", "kind"))
    first_day = F.min("event_date").over(Window.partitionBy("host"))
    is_new = F.col("kind").isNotNull() & (F.col("event_date") == first_shown) & (F.col("event_date") > first_day)
    days = shown.withColumn("is_new", is_new.cast("int")).where("n > 0").groupBy("host", "event_date").agg(
        F.sum("n").alias("n_alerts"), F.array_sort(F.collect_set("kind")).alias("kinds"), F.sum("is_new").alias("n_new"),
        F.size(F.array_distinct(F.flatten(F.collect_list("tactics")))).alias("n_tactics"),
    )
    sizes = {"kinds": F.size("kinds"), "new_kinds": F.col("n_new"), "tactics": F.col("n_tactics")}
    levels = [F.when(sizes[what] >= n, F.lit(f"{what}>={n}")) for what, steps in LEVELS.items() for n in steps]
    return days.select("host", "event_date", "n_alerts", "kinds", "n_new", F.concat("kinds", F.array_compact(F.array(*levels))).alias("traits"))


@dataclass(frozen=True)
class Model:
    """The chance that a day is an adversary's, as log odds: a start value plus a weight for each trait it shows."""

    start: float
    weights: dict[str, float]

    def chance(self, traits: str = "traits") -> Column:
        """Traits that the model has never seen say nothing."""
        if not self.weights:
            return F.lit(1 / (1 + math.exp(-self.start)))
        weights = F.create_map(*[F.lit(x) for pair in sorted(self.weights.items()) for x in pair])
        total = F.aggregate(traits, F.lit(self.start), lambda odds, t: odds + F.coalesce(F.try_element_at(weights, t), F.lit(0.0)))
        return 1 / (1 + F.exp(-total))


def fit(days: DataFrame) -> Model:
    """Fits the two sorts of days to ``days(traits)``.

    Days with equal traits are folded first. Each pass then sums up, over all of them, how
    much each sort shows each trait; only these sums come back, one for each trait. At
    first a day counts as an adversary's by how many traits it shows. The fit is the same
    in every run. Without days, every chance is one half.
    """
    kinds = materialize(days.groupBy(F.array_sort("traits").alias("traits")).agg(F.count("*").alias("n")), "day-kinds")
    most = kinds.agg(F.max(F.size("traits"))).first()[0]
    if not most:
        return Model(0.0, {})
    share, before = F.size("traits") / F.lit(most), {}
    for _ in range(PASSES):
        parts = kinds.select("n", (F.col("n") * share).alias("hostile"), F.explode(F.array_append("traits", F.lit(None))).alias("trait"))
        sums = {r[0]: (r[1], r[2] - r[1]) for r in parts.groupBy("trait").agg(F.sum("hostile"), F.sum("n")).collect()}
        # Every day has the null trait, so its sums are those of all days.
        totals = sums.pop(None)
        chances = {
            (t, sort): (pair[sort] + PRIOR_DAYS) / (totals[sort] + 2 * PRIOR_DAYS) for t, pair in sums.items() for sort in (0, 1)
        }
        if sum(chances[t, 0] for t in sums) < sum(chances[t, 1] for t in sums):
            totals, chances = totals[::-1], {(t, 1 - sort): p for (t, sort), p in chances.items()}
        odds = lambda p: math.log(p / (1 - p))
        start = math.log((totals[0] + PRIOR_DAYS) / (totals[1] + PRIOR_DAYS)) + sum(
            math.log((1 - chances[t, 0]) / (1 - chances[t, 1])) for t in sums
        )
        model = Model(start, {t: odds(chances[t, 0]) - odds(chances[t, 1]) for t in sums})
        if before and max(abs(p - before[key]) for key, p in chances.items()) < SETTLED:
            break
        share, before = model.chance(), chances
    return model


def judge_days(days: DataFrame, model: Model) -> DataFrame:
    """``days`` with the chance that an adversary was at work, and the verdict."""
    judged = days.withColumn("adversary_chance", model.chance())
    return judged.withColumn("verdict", F.when(F.col("adversary_chance") >= 0.5, "adversary").otherwise("administrator"))
