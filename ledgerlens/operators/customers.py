"""Raw customer records: typed columns, rows that can't be loaded, and records of the same person."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_whitespace
from ledgerlens.operators.components import connected_components
from ledgerlens.session import store_once

REFERENCE = r"\A[Cc]-[0-9]+\z"
# Pattern of a signup time, and the places of year, month and day in it.
SIGNUP_FORMATS = (
    (r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z", (1, 2, 3)),
    (r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", (3, 1, 2)),
    (r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", (3, 2, 1)),
)
# Points for a value that two records share; names may differ by one character.
POINTS = {"email": 2, "phone": 1, "country_code": 1, "signup_date": 1, "customer_name": 1}


def signup_date(text: Column) -> Column:
    """The date of a signup time in one of the known formats; NULL for other texts and days that don't exist."""
    found = [F.when(text.rlike(p), F.concat_ws("-", *[F.regexp_extract(text, p, i) for i in places]).try_cast("date"))
             for p, places in SIGNUP_FORMATS]
    return F.coalesce(*found)


def typed_customers(raw: DataFrame) -> DataFrame:
    """One row per raw record with typed columns and ``reason``, which is NULL when it has a valid customer id.

    Texts lose outer white space, and blank ones become NULL.
    """
    def clean(name: str) -> Column:
        return F.nullif(strip_whitespace(name), F.lit(""))

    ref = clean("cust_ref")
    fits = ref.rlike(REFERENCE)
    number = F.when(fits, F.substring(ref, 3, 2 ** 31 - 1).try_cast("bigint"))
    reason = (F.when(ref.isNull(), "no_reference").when(~fits, "bad_reference")
              .when(number.isNull(), "id_out_of_range"))
    return raw.select(
        "raw_row_id", number.alias("customer_id"),
        F.nullif(F.concat_ws(" ", clean("first_name"), clean("last_name")), F.lit("")).alias("customer_name"),
        F.lower(clean("email")).alias("email"), clean("phone").alias("phone"),
        F.upper(clean("country")).alias("country_code"), signup_date(clean("signup_ts")).alias("signup_date"),
        reason.alias("reason"))


def enough(points: dict[str, int], threshold: int) -> list[tuple[str, ...]]:
    """The smallest sets of columns whose points reach the threshold."""
    found: list[tuple[str, ...]] = []
    for size in range(len(points) + 1):
        for chosen in combinations(points, size):
            if sum(points[c] for c in chosen) >= threshold and not any(set(f) <= set(chosen) for f in found):
                found.append(chosen)
    return found


def _in_groups(rows: DataFrame, node: str, key: str, joins: Column | None = None) -> DataFrame:
    """Link each row to the smallest node that shares its key: (a, b).

    Keys are reduced before they meet the rows again, so a common key makes
    one link per row and never a pair of its rows. ``joins`` is a condition
    that some row of a group must meet.
    """
    firsts = rows.groupBy(key).agg(F.min(node).alias("b"), F.max(node).alias("_last"),
                                   F.bool_or(F.lit(True) if joins is None else joins).alias("_joins"))
    return rows.join(firsts.where("b < _last AND _joins"), key).select(F.col(node).alias("a"), "b")


def same_person_links(people: DataFrame, threshold: int = 4) -> DataFrame:
    """Links (a, b) between raw_row_ids that connect the records of each person.

    Two records are linked when they have the same customer id, or when the
    ``POINTS`` of the values they share reach the threshold. Records that reach
    it share all columns of one of the smallest sufficient sets, so these sets
    are the blocking keys and no pair has to be scored. Where a set includes the
    name, records with the other columns in common are compared by names alone:
    names one character apart agree after leaving out one place, or one of them
    is the other without one character.
    """
    def together(i: int, columns: tuple[str, ...]) -> Column:
        values = [F.col(c).cast("string") for c in columns if c != "customer_name"]
        every = F.lit(True)
        for c in columns:
            every = every & F.col(c).isNotNull()
        name = F.lower("customer_name") if "customer_name" in columns else F.lit(None).cast("string")
        return F.when(every, F.struct(F.array(F.lit(str(i)), *values).alias("key"), name.alias("name")))

    sets = [("customer_id",), *enough(POINTS, threshold)]
    keyed = people.select("raw_row_id", F.explode(F.array_compact(F.array(
        *[together(i, c) for i, c in enumerate(sets)]))).alias("k")).select("raw_row_id", "k.*")
    exact = _in_groups(keyed.select("raw_row_id", F.struct("key", "name").alias("both")), "raw_row_id", "both")
    # One row per name from here on, and only where different names meet.
    names = keyed.where("name IS NOT NULL").groupBy("key", "name").agg(F.min("raw_row_id").alias("raw_row_id"))
    names = store_once(names, "names")
    several = names.groupBy("key").agg(F.count("*").alias("_n")).where("_n > 1").select("key")
    # (text, whether a name makes this text a link): the name, the name with a place left open, and without it.
    forms = F.expr("""concat(array(struct(name AS form, true AS own)),
        flatten(transform(sequence(1, length(name)), i -> array(
            struct(concat(left(name, i - 1), '\\0', substring(name, i + 1)) AS form, true AS own),
            struct(concat(left(name, i - 1), substring(name, i + 1)) AS form, false AS own)))))""")
    near = names.join(several, "key").select("raw_row_id", "key", F.explode(forms).alias("f")).select(
        "raw_row_id", F.struct("key", "f.form").alias("both"), "f.own").distinct()
    return exact.union(_in_groups(near, "raw_row_id", "both", F.col("own")))


def same_person_groups(people: DataFrame, threshold: int = 4) -> DataFrame:
    """Each record that is linked to another: ``raw_row_id, customer_id, group_id, group_size``."""
    members = store_once(connected_components(same_person_links(people, threshold)), "person_groups")
    sizes = members.groupBy("root").agg((F.countDistinct("node") + 1).alias("group_size"))
    every = members.union(members.select(F.col("root").alias("node"), "root")).distinct()
    return (every.join(sizes, "root").join(people.select(F.col("raw_row_id").alias("node"), "customer_id"), "node")
            .select(F.col("node").alias("raw_row_id"), "customer_id", F.col("root").alias("group_id"), "group_size"))
