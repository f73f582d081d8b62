"""Jobs about subscribers and their numbers: influence, copied cards, exports, clean calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import cleaning, contacts, influence, movements, overlaps, pseudonyms, sequences, takeovers
from eventide.plans.logins import BREAK_INS_SQL
from eventide.session import work_dir
from eventide.sinks import files
from eventide.sources.tables import read_table


def subscriber_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numbers by how much calling flows to them, to find hubs for retention and fraud work."""
    return influence.influence(influence.call_network(read_table(spark, data_dir, "call_log")))


def overlapping_caller_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls made while the same number talked through another station, a sign of a copied SIM."""
    return overlaps.overlapping_calls(read_table(spark, data_dir, "call_log"))


def station_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How subscribers move between stations, to plan the network and transport."""
    return movements.station_trips(read_table(spark, data_dir, "call_log"))


def break_in_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls from a subscriber's numbers in the hour after a break-in, to catch account takeovers."""
    return takeovers.calls_after_break_ins(sequences.break_ins(read_table(spark, data_dir, "login_events")),
                                           read_table(spark, data_dir, "phone_book"), read_table(spark, data_dir, "call_log"))


def shared_contact_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of numbers that call largely the same people: one subscriber behind two numbers."""
    return contacts.shared_contacts(read_table(spark, data_dir, "call_log"))


def pseudonymised_calls(spark: SparkSession, data_dir: str, key: bytes = b"test-key") -> DataFrame:
    """The call log for analysts: numbers replaced by tokens under the secret ``key``."""
    calls = read_table(spark, data_dir, "call_log").select(
        "seq", "sid", F.col("call_out").alias("caller"), F.col("call_in").alias("callee"), "call_type", "call_time", "duration")
    return pseudonyms.pseudonymise(calls, ["caller", "callee"], key)


def clean_call_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean calls and, by reason, those set aside; return what readers of all outputs see."""
    labelled = cleaning.labelled_calls(read_table(spark, data_dir, "call_log"))
    path = work_dir(spark, "clean-calls")
    files.write_routes(labelled, path, "label")
    labels = (cleaning.CLEAN, cleaning.REDELIVERED, cleaning.BAD_TIME, cleaning.BAD_OUTCOME)
    outputs = [files.read_route(spark, path, label, "label", labelled.schema).withColumn("label", F.lit(label))
               for label in labels]
    table = outputs[0]
    for output in outputs[1:]:
        table = table.unionByName(output)
    return table.select(*labelled.columns)


# ---------------------------------------------------------------------------
# SQL (DuckDB, tables as views under their names) stating what the jobs return.
# ---------------------------------------------------------------------------

# Calls that lasted, each content once with its smallest seq.
CONNECTED_CALLS_CTE = """c AS (
  SELECT min(seq) AS seq, sid, call_out, call_in, call_time, duration, call_time + duration * 1000 AS ends
  FROM call_log WHERE call_type = 'success' AND duration > 0 GROUP BY ALL)"""

# The latest-ending earlier call of the same caller at another station.
OVERLAPPING_CALLS_SQL = f"""
WITH {CONNECTED_CALLS_CTE}
SELECT c.seq, c.call_out, c.sid, c.call_time, o.seq AS other_seq, o.sid AS other_sid,
       least(o.ends, c.ends) - c.call_time AS overlap_ms
FROM c JOIN c o ON c.call_out = o.call_out AND c.sid <> o.sid AND o.ends > c.call_time
  AND (o.call_time, o.seq) < (c.call_time, c.seq)
QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY o.ends DESC, o.seq) = 1
"""

# Every call with a uniform outcome and the first reason to set it aside.
LABELLED_CALLS_SQL = r"""
WITH t AS (
  SELECT *, lower(regexp_replace(call_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word,
         row_number() OVER (PARTITION BY sid, call_out, call_in, call_type, call_time, duration ORDER BY seq) AS copy
  FROM call_log),
o AS (SELECT *, CASE WHEN word IN ('buzy', 'basy') THEN 'busy' WHEN word IN ('success', 'fail', 'busy', 'barring') THEN word END
             AS outcome FROM t)
SELECT seq, CASE WHEN copy > 1 THEN 'redelivered' WHEN call_time <= 0 THEN 'bad_time' WHEN outcome IS NULL THEN 'bad_outcome'
                 ELSE 'clean' END AS label, sid, call_out, call_in, outcome, call_time, duration
FROM o
"""

# Successive calls of a number at two stations within an hour, by pair of stations.
STATION_TRIPS_SQL = """
WITH c AS (SELECT call_out, sid, call_time, min(seq) AS seq FROM call_log WHERE call_time <> 0 GROUP BY ALL),
t AS (SELECT call_out, sid AS to_sid, lag(sid) OVER w AS from_sid, call_time - lag(call_time) OVER w AS ms
      FROM c WINDOW w AS (PARTITION BY call_out ORDER BY call_time, seq))
SELECT from_sid, to_sid, count(*) AS trips, count(DISTINCT call_out) AS callers, median(ms) AS median_ms
FROM t WHERE from_sid <> to_sid AND ms < 3600000 GROUP BY ALL
"""

# Calls within an hour of a break-in, from numbers listed under the user's name.
BREAK_IN_CALLS_SQL = rf"""
WITH b AS ({BREAK_INS_SQL}),
n AS (SELECT DISTINCT b.id, b.user_name, b.event_time * 1000 AS since, p.phone_number FROM b JOIN phone_book p
        ON regexp_replace(nfc_normalize(b.user_name), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
         = regexp_replace(nfc_normalize(p.name), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
SELECT n.id, c.seq, n.user_name, c.call_out, c.call_in, c.call_time,
       CASE WHEN c.call_in IS NOT NULL THEN NOT EXISTS (
         SELECT 1 FROM call_log o WHERE o.call_out = c.call_out AND o.call_in = c.call_in AND o.call_time < c.call_time) END AS new_contact
FROM n JOIN call_log c ON c.call_out = n.phone_number AND c.call_time >= n.since AND c.call_time < n.since + 3600000
"""

# All pairs of numbers with a contact in common, and how alike their contacts are.
SHARED_CONTACTS_SQL = """
WITH c AS (SELECT DISTINCT call_out, call_in FROM call_log WHERE call_type = 'success' AND call_in <> call_out),
n AS (SELECT call_out, count(*) AS size FROM c GROUP BY ALL HAVING count(*) >= 5),
s AS (SELECT a.call_out AS number_a, b.call_out AS number_b, count(*) AS shared
      FROM c a JOIN c b ON a.call_in = b.call_in AND a.call_out < b.call_out GROUP BY ALL)
SELECT number_a, number_b, shared, shared / (a.size + b.size - shared) AS similarity
FROM s JOIN n a ON a.call_out = number_a JOIN n b ON b.call_out = number_b
WHERE shared / (a.size + b.size - shared) >= CAST(0.3 AS DOUBLE)
"""
