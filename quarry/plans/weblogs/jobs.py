"""Web access-log jobs over the ``access_lines`` table.

Every job starts from the same parse (``valid_records``): lines lose trailing
carriage returns and spaces, split into seven '#'-fields with a three-part
request, and need an integer response code and a non-negative byte count.
Repeated lines count each time.  Aggregations rely on Spark's partial
aggregation, which absorbs the crawler IP that sends a tenth of all lines
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.records import (
    ACCESS_RECORD_FIELDS, access_is_valid, access_reason, access_records, parse_access_lines)
from quarry.functions.text import date_time_ntz
from quarry.operators.aggregates import salted_sum
from quarry.operators.joins import lookup_join
from quarry.operators.ranking import global_positions, top_n
from quarry.operators.relational import project_columns
from quarry.session import fresh_dir, shared_dir
from quarry.sources.files import join_fields, read_table, write_text_lines

LINE_COLUMNS = ["log_file", "line_no", "line"]
RECORD_COLUMNS = ["log_file", "line_no", *ACCESS_RECORD_FIELDS]


# ------------------------------------------------------------------ parsing
def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines", LINE_COLUMNS, spread_scan=True)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line with its nine parsed fields and a ``reason`` (null if valid)."""
    return parse_access_lines(lines)


def valid_records(lines: DataFrame) -> DataFrame:
    """One typed record per valid line, with ``log_file`` and ``line_no``."""
    return access_records(lines, ["log_file", "line_no"])


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines with the raw text and the first rule they break."""
    return (lines.where(~access_is_valid("line"))
            .select("log_file", "line_no", "line", access_reason("line").alias("reason")))


def write_parsed(lines: DataFrame, path: str) -> tuple[str, str]:
    """Parse once and write records and quarantine in one pass.

    Both land in one dataset partitioned by ``part``, so the lines are
    scanned and parsed a single time.  Mode overwrite: a rerun replaces the
    earlier output.  Returns the record and quarantine folders.
    """
    parsed = parsed_lines(lines)
    is_valid = F.col("reason").isNull()
    out = parsed.select(
        *RECORD_COLUMNS, F.when(~is_valid, F.col("line")).alias("line"), "reason",
        F.when(is_valid, F.lit("records")).otherwise(F.lit("quarantine")).alias("part"))
    out.write.mode("overwrite").partitionBy("part").parquet(path)
    return f"{path}/part=records", f"{path}/part=quarantine"


def read_written_records(spark: SparkSession, records_path: str) -> DataFrame:
    return _read_part(spark, records_path, _record_schema()).select(*RECORD_COLUMNS)


def _read_part(spark: SparkSession, part_path: str, schema: str) -> DataFrame:
    """One part of a dataset written by ``write_parsed``; a part that got no
    rows has no folder and reads as empty."""
    base, _, part = part_path.rpartition("/part=")
    return spark.read.schema(f"{schema}, part string").parquet(base).where(F.col("part") == part)


def read_written_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantine written by ``write_parsed``: (log_file, line_no, line, reason)."""
    return (_read_part(spark, quarantine_path, _record_schema() + ", line string, reason string")
            .select("log_file", "line_no", "line", "reason"))


def _record_schema() -> str:
    return ("log_file string, line_no bigint, ip string, client_id string, user_id string, "
            "date_time string, method string, url string, protocol string, "
            "response_code int, bytes bigint")


# --------------------------------------------------------------------- jobs
def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all access-log lines into the typed record table and its
    quarantine (both under the shared folder), then return the records."""
    records_path, _ = write_parsed(access_lines(spark, data_dir),
                                   shared_dir(spark, "tables", "access_log"))
    return read_written_records(spark, records_path)


def access_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be parsed, each with the first reason that applies:
    blank, fields, request or number."""
    return quarantined_lines(access_lines(spark, data_dir))


def traffic_report(records: DataFrame, top_codes: int = 2, min_hits: int = 3) -> DataFrame:
    """Long-form report (section, item, value): byte statistics, the most
    frequent response codes and the IPs seen more than ``min_hits`` times.

    The records are reduced once to per-(ip, code) partial sums; the three
    sections are small aggregates of that one shuffle, which the plan reuses.
    """
    per_key = (records.groupBy("ip", "response_code")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("total"),
                    F.max("bytes").alias("mx"), F.min("bytes").alias("mn")))
    stats = per_key.agg(F.max("mx").alias("max"), F.min("mn").alias("min"),
                        F.sum("total").alias("total"),
                        F.coalesce(F.sum("n"), F.lit(0)).alias("count"))
    stats = stats.select("*", F.when(F.col("count") > 0, F.expr("total div count")).alias("mean"))
    bytes_section = stats.select(
        F.lit("bytes").alias("section"),
        F.expr("stack(5, 'max', max, 'min', min, 'total', total, 'count', count, "
               "'mean', mean) AS (item, value)"))
    codes = per_key.groupBy("response_code").agg(F.sum("n").alias("value"))
    top = (top_n(codes, [F.desc("value"), F.asc("response_code")], top_codes)
           .select(F.lit("top_code").alias("section"),
                   F.col("response_code").cast("string").alias("item"), "value"))
    ips = (per_key.groupBy("ip").agg(F.sum("n").alias("value"))
           .where(F.col("value") > min_hits)
           .select(F.lit("frequent_ip").alias("section"), F.col("ip").alias("item"), "value"))
    return (bytes_section.select("section", "item", F.col("value").cast("bigint"))
            .unionByName(top).unionByName(ips))


def access_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte statistics, the two most frequent response codes and the IPs
    with more than three valid lines, in long form.  Invalid lines are set
    aside with their file and line number in the quarantine beside the
    parsed records, from which the report is made."""
    records, _ = write_parsed(access_lines(spark, data_dir), fresh_dir(spark, "tables", "access_report"))
    return traffic_report(read_written_records(spark, records))


def salted_key_totals(spark: SparkSession, data_dir: str, salts: int = 10) -> DataFrame:
    """Bytes and line count per IP through a two-phase salted aggregation,
    so the crawler IP's lines are summed by ``salts`` tasks in parallel."""
    records = valid_records(access_lines(spark, data_dir))
    return salted_sum(records, "ip",
                      {"total_bytes": F.sum("bytes"), "lines": F.count(F.lit(1))},
                      row_id=["log_file", "line_no"], salts=salts)


def distinct_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parsed records over all nine fields (re-shipped lines collapse)."""
    return valid_records(access_lines(spark, data_dir)).select(*ACCESS_RECORD_FIELDS).distinct()


def export_records_as_text(records: DataFrame, path: str) -> DataFrame:
    """Write the nine fields of every record as a comma-joined line into a
    new folder; returns the written lines with their source position."""
    lines = records.select("log_file", "line_no",
                           join_fields(ACCESS_RECORD_FIELDS).alias("text"))
    write_text_lines(lines, F.col("text"), path)
    return lines


def log_text_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export parsed records as comma-joined text to ``path`` (a fresh folder
    under the shared folder when not given)."""
    path = path or fresh_dir(spark, "exports", "access_log_text")
    return export_records_as_text(valid_records(access_lines(spark, data_dir)), path)


def first_log_lines(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` raw lines in (file, line number) order."""
    head = top_n(access_lines(spark, data_dir), ["log_file", "line_no"], n, out="position")
    return head.select("position", "log_file", "line_no", "line")


def ip_url_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records projected to renamed client and request columns."""
    records = valid_records(access_lines(spark, data_dir))
    return project_columns(records, {"log_file": "log_file", "line_no": "line_no",
                                     "client_ip": "ip", "path": "url",
                                     "status": "response_code"})


def url_path_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-empty path segment of each URL (query string cut)."""
    records = valid_records(access_lines(spark, data_dir))
    path = F.substring_index("url", "?", 1)
    segments = F.array_remove(F.split(path, "/", -1), "")
    return (records.select("log_file", "line_no", F.posexplode(segments).alias("pos", "segment"))
            .select("log_file", "line_no", (F.col("pos") + 1).cast("int").alias("position"),
                    "segment"))


def daily_traffic_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and bytes per calendar day of the event time and response code."""
    records = valid_records(access_lines(spark, data_dir))
    ts = date_time_ntz("date_time")
    # Lines without a valid time form a null-day group, dropped by a filter
    # on the aggregate: a filter on ``day`` itself would be pushed down to
    # the scan and repeat the line split there.
    return (records.select(F.to_date(ts).alias("day"), "response_code", "bytes")
            .groupBy("day", "response_code")
            .agg(F.count("day").alias("hits"), F.sum("bytes").alias("total_bytes"))
            .where(F.col("hits") > 0))


def top_urls_by_hits(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most requested URLs, ties to the smaller URL."""
    hits = (valid_records(access_lines(spark, data_dir))
            .groupBy("url").agg(F.count(F.lit(1)).alias("hits")))
    return top_n(hits, [F.desc("hits"), F.asc("url")], n).select("rank", "url", "hits")


def ip_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per IP: hits, 4xx and 5xx counts, bytes and the error share."""
    records = valid_records(access_lines(spark, data_dir))
    code = F.col("response_code")
    prof = records.groupBy("ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(code.between(400, 499), 1)).alias("client_errors"),
        F.count(F.when(code.between(500, 599), 1)).alias("server_errors"),
        F.sum("bytes").alias("total_bytes"))
    share = (F.col("client_errors") + F.col("server_errors")).cast("double") / F.col("hits")
    return prof.select("ip", "hits", "client_errors", "server_errors", "total_bytes",
                       share.alias("error_share"))


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each IP: runs of requests at most 30 minutes apart.

    Requests of one half hour always belong together.  They are summed first,
    so the busiest crawler brings 48 rows a day to the ordered step.
    """
    at = F.col("at")
    halves = (valid_records(access_lines(spark, data_dir))
              .select("ip", "bytes", date_time_ntz("date_time").alias("at"),
                      F.substring("date_time", 1, 13).alias("hour"),
                      (F.substring("date_time", 15, 2) >= "30").alias("late"))
              .groupBy("ip", "hour", "late")
              .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("at").alias("hits"),
                   F.sum(F.when(at.isNotNull(), F.col("bytes"))).alias("bytes"))
              .where("hits > 0"))
    order = Window.partitionBy("ip").orderBy("first")
    begins = F.expr("first > before + interval 30 minutes").cast("int")
    return (halves.withColumn("before", F.lag("last").over(order))
            .withColumn("visit", F.sum(F.coalesce(begins, F.lit(0))).over(order))
            .groupBy("ip", "visit")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 F.sum("hits").alias("hits"), F.sum("bytes").alias("total_bytes"))
            .drop("visit"))


def daily_site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site's daily figures, written to the shared folder in place of
    those of the run before."""
    path = shared_dir(spark, "tables", "daily_site_summary")
    days = summarise_days(valid_records(access_lines(spark, data_dir)))
    days.write.mode("overwrite").parquet(path)
    return spark.read.schema(days.schema).parquet(path)


def summarise_days(records: DataFrame) -> DataFrame:
    """Hits, clients, visits, errors and bytes of each day, without re-shipped
    records.  A visit ends with 30 silent minutes and counts on its first day.

    Records are summed per client and half hour, which never holds a pause
    that long.  Beside its neighbours in time, each sum tells whether a client
    is new or new on that day and whether a visit begins or ends with it.
    """
    halves = (records.select(*ACCESS_RECORD_FIELDS).distinct()
              .select("ip", "response_code", "bytes", date_time_ntz("date_time").alias("at"))
              .where("at is not null")
              .groupBy("ip", F.to_date("at").alias("day"), F.hour("at").alias("hour"), (F.minute("at") >= 30).alias("late"))
              .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("hits"),
                   F.count_if(F.col("response_code").between(400, 599)).alias("errors"), F.sum("bytes").alias("bytes")))
    order = Window.partitionBy("ip").orderBy("first")
    pause = F.expr("interval 30 minutes")
    begins = F.coalesce(F.col("first") > F.lag("last").over(order) + pause, F.lit(True))
    ends = F.coalesce(F.lead("first").over(order) > F.col("last") + pause, F.lit(True))
    before = F.lag("day").over(order)
    return (halves.select("*", begins.alias("begins"), ends.alias("ends"), before.alias("day_before"))
            .groupBy("day")
            .agg(F.sum("hits").alias("hits"),
                 F.count_if(~F.col("day").eqNullSafe(F.col("day_before"))).alias("clients"),
                 F.count_if(F.col("day_before").isNull()).alias("new_clients"),
                 F.count_if("begins").alias("visits"),
                 F.count_if(F.expr("begins and ends and hits = 1")).alias("bounces"),
                 F.sum("errors").alias("errors"), F.sum("bytes").alias("total_bytes")))


def open_sessions_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many client sessions are open in each minute, silent ones left out."""
    return concurrent_sessions(client_sessions(spark, data_dir))


def concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """``minute`` and ``open_sessions`` from sessions' first and last times.

    A session adds one at its first minute and takes it back after its last;
    the sum of these marks up to a minute is what is open then.  Marks are
    summed by minute and then by day.  Only the day totals, a row each, are
    added up in one task, and no session is ever joined to its minutes.
    """
    first, last = (F.timestamp_add("SECOND", -F.second(c), F.col(c)) for c in ("session_start", "session_end"))
    marks = (sessions.select(F.explode(F.array(
                F.struct(first.alias("minute"), F.lit(1).alias("change")),
                F.struct((last + F.expr("interval 1 minute")).alias("minute"), F.lit(-1).alias("change")))).alias("m"))
             .groupBy("m.minute").agg(F.sum("m.change").alias("change"))
             .withColumn("day", F.to_date("minute")).checkpoint())
    days = Window.orderBy("day")
    carried = (marks.groupBy("day").agg(F.sum("change").alias("total"), F.min("minute").alias("begins"))
               .select("day", (F.sum("total").over(days) - F.col("total")).alias("before"),
                       F.lead("begins").over(days).alias("next_day")))
    within = Window.partitionBy("day").orderBy("minute")
    spans = (marks.join(F.broadcast(carried), "day")
             .select("minute", (F.col("before") + F.sum("change").over(within)).alias("open_sessions"),
                     F.coalesce(F.lead("minute").over(within), "next_day").alias("until"))
             .where("open_sessions > 0"))
    return spans.select(F.explode(F.expr("sequence(minute, until - interval 1 minute, interval 1 minute)"))
                        .alias("minute"), "open_sessions")


def last_good_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed request with the last good one for its URL before it."""
    return good_before_failure(valid_records(access_lines(spark, data_dir)))


def good_before_failure(records: DataFrame, slice_seconds: int = 60) -> DataFrame:
    """Failed requests (codes 400-599) with time and place of the last good
    one (200-399) for the same URL at an earlier second, nulls if none.

    A URL's requests are cut into slices of time, so that no task gets all
    requests of a popular one.  A request looks for the last good one in its
    own slice, then among the last ones of earlier slices.
    """
    at = date_time_ntz("date_time")
    code = F.col("response_code")
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("at"))
    requests = (records.select("log_file", "line_no", "url", "response_code", at.alias("at"))
                .withColumn("second", second).withColumn("slice", F.floor(F.col("second") / slice_seconds))
                .withColumn("good", F.when(code.between(200, 399) & F.col("at").isNotNull(),
                                           F.struct("at", "log_file", "line_no")))
                .repartition("url", "slice"))
    before = (Window.partitionBy("url", "slice").orderBy("second")
              .rangeBetween(Window.unboundedPreceding, -1))
    slices = (requests.groupBy("url", "slice").agg(F.max("good").alias("best"))
              .withColumn("earlier", F.max("best").over(
                  Window.partitionBy("url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)))
              .select("url", "slice", "earlier"))
    failed = requests.withColumn("near", F.max("good").over(before)).where(
        code.between(400, 599) & F.col("at").isNotNull())
    found = failed.join(slices, ["url", "slice"], "left").withColumn("good", F.coalesce("near", "earlier"))
    return found.select("log_file", "line_no", "url", "response_code", F.col("at").alias("failed_at"),
                        F.col("good.at").alias("good_at"), F.col("good.log_file").alias("good_log_file"),
                        F.col("good.line_no").alias("good_line_no"))


def traffic_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and bytes by day, response code and method with all subtotals.
    ``all_days``, ``all_codes`` and ``all_methods`` mark what a row sums over,
    which tells a subtotal from requests without a valid day."""
    keys = {"day": "all_days", "response_code": "all_codes", "method": "all_methods"}
    # Every line counts in eight totals; summed first, only the sums are copied.
    finest = (valid_records(access_lines(spark, data_dir))
              .select(F.to_date(date_time_ntz("date_time")).alias("day"), "response_code", "method", "bytes")
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), F.sum("bytes").alias("bytes")))
    return (finest.cube(*keys)
            .agg(*[F.grouping(key).cast("boolean").alias(name) for key, name in keys.items()],
                 F.sum("lines").alias("hits"), F.sum("bytes").alias("total_bytes")))


def unusual_traffic_hours(spark: SparkSession, data_dir: str, hours: int = 168, spreads: float = 3.0) -> DataFrame:
    """Hours whose hits differ from the mean of the ``hours`` before by more
    than ``spreads`` standard deviations are marked ``unusual``.  Silent hours
    count as zero and are listed too, but for those after ``hours`` silent ones.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    at = date_time_ntz("date_time")
    counted = (valid_records(access_lines(spark, data_dir))
               .select(F.floor(F.timestamp_diff("SECOND", epoch, at) / 3600).alias("n"))
               .groupBy("n").agg(F.count("n").alias("hits")).where("hits > 0").checkpoint())
    ends = counted.agg(F.min("n").alias("first"), F.max("n").alias("last"))
    listed = (counted.select(F.explode(F.sequence("n", F.col("n") + hours)).alias("n"), "hits", F.col("n").alias("own"))
              .groupBy("n").agg(F.coalesce(F.sum(F.expr("if(n = own, hits, 0)")), F.lit(0)).alias("hits")))
    # One row an hour is left, which one task orders.  Hours that are missing
    # from the frame are silent, and add nothing to either sum.
    week = Window.orderBy("n").rangeBetween(-hours, -1)
    hits = F.col("hits").cast("decimal(38, 0)")
    sums = listed.select("n", "hits", F.coalesce(F.sum("hits").over(week), F.lit(0)).alias("total"),
                         F.coalesce(F.sum(hits * hits).over(week), F.lit(0)).cast("double").alias("squares"))
    usual = F.col("total") / hours
    variance = (F.col("squares") * hours - F.col("total").cast("double") ** 2) / (hours * hours)
    spread = F.sqrt(F.greatest(variance, F.lit(0.0)))
    return (sums.join(F.broadcast(ends), F.col("n").between(F.col("first") + hours, F.col("last")))
            .select(F.timestamp_add("HOUR", F.col("n").cast("int"), epoch).alias("hour"), "hits",
                    usual.alias("usual"), spread.alias("spread"))
            .withColumn("unusual", F.abs(F.col("hits") - F.col("usual")) > spreads * F.col("spread")))


def anonymous_request_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with its user; anonymous ones get the user last seen at
    their IP.  IPs are reduced to one user each before the join, so no request
    is multiplied."""
    records = valid_records(access_lines(spark, data_dir)).select(
        "log_file", "line_no", "ip", "date_time", "user_id")
    last = (records.where("user_id <> '-'").groupBy("ip")
            .agg(F.max(F.struct("date_time", "user_id")).alias("seen"))
            .select("ip", F.col("seen.user_id").alias("last_user")).checkpoint())
    anonymous = F.col("user_id") == "-"
    return lookup_join(records, last, ["ip"], "left").select(
        "log_file", "line_no", "ip",
        F.when(anonymous, F.col("last_user")).otherwise(F.col("user_id")).alias("user_id"),
        (anonymous & F.col("last_user").isNotNull()).alias("attributed"))


def ip_totals_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte totals per IP numbered 1..n by descending total, ties to the
    smaller IP; numbered without gathering the IPs in one partition."""
    totals = (valid_records(access_lines(spark, data_dir))
              .groupBy("ip").agg(F.sum("bytes").alias("total_bytes")))
    ranked = global_positions(totals, [F.desc("total_bytes"), F.asc("ip")])
    return ranked.select("position", "ip", "total_bytes")


def approx_distinct_ips_per_day(spark: SparkSession, data_dir: str,
                                rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct IPs per day (relative standard
    deviation ``rsd``; constant memory per group whatever the traffic)."""
    records = valid_records(access_lines(spark, data_dir))
    # As in daily_traffic_by_code, the null-day group is dropped after aggregating.
    return (records.select(F.to_date(date_time_ntz("date_time")).alias("day"), "ip")
            .groupBy("day")
            .agg(F.approx_count_distinct("ip", rsd).cast("double").alias("est_distinct_ips"),
                 F.count("day").alias("_n"))
            .where(F.col("_n") > 0).drop("_n"))


def approx_bytes_quantiles(spark: SparkSession, data_dir: str,
                           accuracy: int = 10_000) -> DataFrame:
    """Median, 95th and 99th percentile of bytes per response code from a
    mergeable quantile sketch (rank error about n / accuracy)."""
    records = valid_records(access_lines(spark, data_dir))
    q = F.percentile_approx("bytes", [0.5, 0.95, 0.99], accuracy)
    return (records.groupBy("response_code").agg(q.alias("q"))
            .select("response_code", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def heavy_hitter_urls(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """URLs with more than ``share`` of all valid requests.

    Counts are exact: per-URL partial counts combine map-side, and the total
    is a scalar subquery of the same plan.
    """
    records = valid_records(access_lines(spark, data_dir))
    total = records.select(F.count(F.lit(1))).scalar()
    hits = records.groupBy("url").agg(F.count(F.lit(1)).alias("hits"))
    return (hits.where(F.col("hits") > F.lit(share) * total)
            .select("url", F.col("hits").cast("double").alias("est_hits")))
