"""Find stored flights that contradict themselves.

All rules are checked in one pass: equal rows are first brought together with
their number, which finds copies, and each distinct row is then judged once and
counts as often as it is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.values import calendar_parts
from flightdeck.operators.cleaning import counted_flights
from flightdeck.schema import FLIGHT_NAMES


def _rules() -> dict[str, Column]:
    """For every rule, whether a row breaks it."""
    no = F.lit(False)
    late, cancelled, code = F.col("arr_delay"), F.col("cancelled"), F.col("cancellation_code")
    calendar = no
    for name, part in calendar_parts(F.col("fl_date")).items():
        calendar = calendar | ~F.col(name).eqNullSafe(part)
    flag = F.when(late.isNotNull(), F.when(late > 0, 1).otherwise(0))
    return {
        "calendar": calendar,
        "delay_flag": ~F.col("is_delay").eqNullSafe(flag),
        "no_arrival": late.isNotNull() & (cancelled.eqNullSafe(F.lit(1)) | F.col("diverted").eqNullSafe(F.lit(1))),
        "cancel_code": F.when(cancelled == 1, ~F.coalesce(code.isin("A", "B", "C", "D"), no))
                        .when(cancelled == 0, code.isNotNull()).otherwise(no),
        "carrier_code": ~F.coalesce(F.col("op_carrier").rlike(r"^[A-Z0-9]{2}\z"), no),
    }


def audited(flights: DataFrame) -> DataFrame:
    """Every distinct row with ``copies``, how often it is stored, and ``broken``: per rule, how many of these break it."""
    distinct = counted_flights(flights)
    copies = F.col("copies")
    found = [F.struct(F.lit(rule).alias("rule"), F.when(broken, copies).otherwise(0).alias("rows"))
             for rule, broken in _rules().items()]
    return distinct.withColumn("broken", F.array(*found, F.struct(F.lit("copy").alias("rule"), (copies - 1).alias("rows"))))


def audit_report(rows: DataFrame) -> DataFrame:
    """Per rule the stored rows checked and those that break it, from :func:`audited`; rules that all rows keep included."""
    names = [*_rules(), "copy"]
    broken = [F.coalesce(F.sum(F.col("broken")[i]["rows"]), F.lit(0)) for i in range(len(names))]
    checked = F.coalesce(F.sum("copies"), F.lit(0))
    return rows.agg(F.array(*[F.struct(F.lit(n).alias("rule"), checked.alias("rows_checked"), b.alias("rows_broken"))
                              for n, b in zip(names, broken)]).alias("rules")).select(F.inline("rules"))


def broken_rows(rows: DataFrame) -> DataFrame:
    """Rows that break a rule, once for each such ``rule``, with the number of stored ``rows`` that do."""
    return (rows.select(*FLIGHT_NAMES, F.explode("broken").alias("found"))
            .select("found.*", *FLIGHT_NAMES).where("rows > 0"))


HISTORY_AUDIT_SQL = """
WITH checked AS (
    SELECT *, count(*) OVER () AS n FROM flight_history
), distinct_rows AS (SELECT DISTINCT * FROM flight_history)
SELECT 'calendar' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE year IS DISTINCT FROM year(fl_date)
       OR month IS DISTINCT FROM month(fl_date) OR dayofmonth IS DISTINCT FROM day(fl_date)
       OR dayofweek IS DISTINCT FROM dayofweek(fl_date) + 1) AS rows_broken FROM checked
UNION ALL SELECT 'delay_flag', count(*), count(*) FILTER (WHERE is_delay IS DISTINCT FROM CAST(arr_delay > 0 AS INTEGER))
FROM checked
UNION ALL SELECT 'no_arrival', count(*), count(*) FILTER (WHERE arr_delay IS NOT NULL AND (cancelled = 1 OR diverted = 1))
FROM checked
UNION ALL SELECT 'cancel_code', count(*), count(*) FILTER (
       WHERE cancelled = 1 AND coalesce(cancellation_code NOT IN ('A', 'B', 'C', 'D'), true)
       OR cancelled = 0 AND cancellation_code IS NOT NULL) FROM checked
UNION ALL SELECT 'carrier_code', count(*), count(*) FILTER (
       WHERE NOT coalesce(regexp_full_match(op_carrier, '[A-Z0-9]{2}'), false)) FROM checked
UNION ALL SELECT 'copy', count(*), count(*) - (SELECT count(*) FROM distinct_rows) FROM checked
"""
