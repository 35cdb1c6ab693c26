"""Jobs over logged API calls: final responses, body checks, document
differences with priorities, and call statistics.

A request's *final response* is its logged attempt with the greatest
``attempt`` (ties: the greatest ``response_id``); responses logged twice are
exact copies and count once. It is chosen with a partial ``max`` so retries
never gather in one place before the shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import json as J
from strata.functions.text import utc_date
from strata.functions.urls import request_url
from strata.operators import diff as D
from strata.operators.nodes import document_fields
from strata.operators.priority import (PriorityRule, Reporter, assign_priority as _assign,
                                       assign_priority_with, standard_reporter, word_differences)
from strata.operators.schema import schema_rules, violations
from strata.operators.skew import broadcast_if_small
from strata.sources.tables import Tables

PERCENTILE_ACCURACY = 10_000


RESPONSE_FIELDS = ("status_code", "received_at", "body", "error", "elapsed_ms")


def final_responses(responses: DataFrame, keep=RESPONSE_FIELDS) -> DataFrame:
    """One row per request: its final logged attempt and the number of distinct attempts.

    Only the ``keep`` fields ride in the aggregate, so a job that needs the
    status code alone never shuffles response bodies.
    """
    chosen = F.max(F.struct("attempt", "response_id", *keep))
    agg = responses.groupBy("request_id").agg(chosen.alias("_f"),
                                              F.size(F.collect_set("attempt")).cast("long").alias("attempts"))
    return agg.select("request_id", "_f.response_id", "_f.attempt", "attempts", *[f"_f.{c}" for c in keep])


def latest_response_per_request(spark: SparkSession, root: str) -> DataFrame:
    """The final logged attempt of each API request."""
    return final_responses(Tables(spark, root).api_responses, keep=("status_code", "received_at")).select(
        "request_id", "response_id", "attempt", "attempts", "status_code", "received_at")


def _with_final(tb: Tables, keep=RESPONSE_FIELDS) -> DataFrame:
    return tb.api_requests.join(final_responses(tb.api_responses, keep), "request_id", "left")


def parse_response_bodies(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Classify each logged body as valid, malformed, empty or missing and describe its root.

    Copies of a response are exact, so each row is classified first and the
    narrow results are de-duplicated: bodies never cross a shuffle. With
    ``quarantine_dir`` the malformed, empty and missing bodies are also
    written there (overwriting an earlier run).
    """
    r = Tables(spark, root).api_responses
    v = J.parse_strict(F.col("body"))
    out = r.select("response_id", "request_id", "body", J.body_outcome("body").alias("outcome"), v.alias("_v"))
    out = out.select("response_id", "request_id", "body", "outcome",
                     J.kind("_v").alias("root_kind"),
                     F.when(J.kind("_v") == J.OBJECT, F.size(J.as_map("_v"))).cast("int").alias("top_keys"))
    if quarantine_dir is not None:
        (out.where(F.col("outcome") != "valid").select("response_id", "request_id", "outcome", "body")
         .dropDuplicates(["response_id"]).write.mode("overwrite").parquet(quarantine_dir))
    return out.drop("body").dropDuplicates(["response_id"])


def _final_checks_base(tb: Tables) -> DataFrame:
    x = _with_final(tb, keep=("status_code", "body"))
    return x.select("*", J.parse_strict(F.col("expected_body")).alias("_exp"),
                    J.parse_strict(F.col("body")).alias("_act"),
                    F.col("response_id").isNotNull().alias("_has"))


def check_status_code(spark: SparkSession, root: str) -> DataFrame:
    """Does each request's final response carry the expected status code?"""
    x = _with_final(Tables(spark, root), keep=("status_code",))
    status = (F.when(F.col("response_id").isNull(), "broken")
              .when(F.col("status_code") == F.col("expected_status"), "passed").otherwise("failed"))
    return x.select("request_id", status.alias("status"), F.col("expected_status").alias("expected"),
                    F.col("status_code").alias("actual"))


def _levels(tb: Tables) -> int:
    return D.max_depth(tb.api_requests, "expected_body")


def check_field(spark: SparkSession, root: str, field: str = "status") -> DataFrame:
    """Strict equality of one top-level field of the final response with the expected document.

    Values are equal when they have the same JSON type and value, compared
    recursively (numbers by value): walking expected against actual and
    actual against expected finds no difference. Both walks and a summary
    row per request come out of one ``explode``, so the requests are read,
    joined and parsed once.
    """
    tb = Tables(spark, root)
    x = _final_checks_base(tb)
    key = F.lit(field)
    scoped = x.where((J.kind("_exp") == J.OBJECT) & F.map_contains_key(J.as_map("_exp"), key))
    act_obj = F.coalesce(J.kind("_act") == J.OBJECT, F.lit(False))
    e = F.element_at(J.as_map("_exp"), key)
    a = F.when(act_obj, F.try_element_at(J.as_map("_act"), key))
    comparable = F.col("_has") & act_obj & a.isNotNull()
    null_v = F.lit(None).cast("variant")
    seeded = scoped.select(
        "request_id", F.col("_has").alias("has"), act_obj.alias("obj"), a.isNotNull().alias("present"),
        F.explode(F.array(
            J.record(summary=F.lit(False), x=F.when(comparable, e), y=F.when(comparable, a),
                     kind=F.when(~comparable, F.lit("skip"))),
            J.record(summary=F.lit(False), x=F.when(comparable, a), y=F.when(comparable, e),
                     kind=F.when(~comparable, F.lit("skip"))),
            J.record(summary=F.lit(True), x=null_v, y=null_v, kind=F.lit("summary")))).alias("_s"))
    seeded = seeded.select("request_id", "has", "obj", "present", F.col("_s.summary").alias("_summary"),
                           F.col("_s.x").alias("_x"), F.col("_s.y").alias("_y"), F.col("_s.kind").alias("_k"))
    keys = ["request_id", "has", "obj", "present", "_summary"]
    walked = D.diff_variants(seeded, keys, "_x", "_y", _levels(tb), kind=F.col("_k"))
    counted = walked.groupBy("request_id", "has", "obj", "present").agg(
        F.count(F.when(~F.col("_summary") & (F.col("kind") != "skip"), 1)).alias("_diffs"))
    status = (F.when(~F.col("has") | ~F.col("obj"), "broken")
              .when(~F.col("present"), "failed")
              .when(F.col("_diffs") == 0, "passed").otherwise("failed"))
    return counted.select("request_id", status.alias("status"))


def check_message(spark: SparkSession, root: str) -> DataFrame:
    """Does the final response's message equal the expected message text?"""
    x = _final_checks_base(Tables(spark, root)).where(J.kind("_exp") == J.OBJECT)
    key = F.lit("message")

    def message(v):
        m = J.as_map(v)
        child = F.try_element_at(m, key)
        return (F.when(~F.map_contains_key(m, key), F.lit(""))
                .when(F.is_variant_null(child), F.lit(None).cast("string"))
                .otherwise(J.render(child)))

    act_obj = J.kind("_act") == J.OBJECT
    expected = message(F.col("_exp"))
    actual = F.when(act_obj, message(F.col("_act")))
    status = (F.when(~F.col("_has") | ~F.coalesce(act_obj, F.lit(False)), "broken")
              .when(F.coalesce(actual == expected, F.lit(False)), "passed").otherwise("failed"))
    return x.select("request_id", status.alias("status"), expected.alias("expected"),
                    F.when(F.col("_has"), actual).alias("actual"))


def check_json_schema(spark: SparkSession, root: str) -> DataFrame:
    """Validate each final response body against the JSON Schema its request names."""
    tb = Tables(spark, root)
    x = _final_checks_base(tb).where(F.col("schema_name").isNotNull()).withColumn("_valid", F.col("_act").isNotNull())
    y = violations(x, ["request_id", "schema_name", "_valid"], "schema_name", "_act", schema_rules(tb.json_schemas))
    status = (F.when(~F.col("has_schema") | ~F.col("_valid"), "broken")
              .when(F.size("violations") == 0, "passed").otherwise("failed"))
    return y.select("request_id", "schema_name", status.alias("status"),
                    F.when(status == "failed", F.col("violations.message")).alias("errors"))


def response_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint and day, how many final bodies fail their schema, and by which keywords, the most frequent first."""
    tb = Tables(spark, root)
    x = _with_final(tb, keep=("received_at", "body")).select(
        "request_id", "endpoint", "schema_name", utc_date("received_at").alias("day"), J.parse_strict("body").alias("_act"))
    judged = violations(x.where("_act is not null and schema_name is not null"), ["request_id", "endpoint", "day"],
                        "schema_name", "_act", schema_rules(tb.json_schemas)).where("has_schema")
    # A NULL stands for the body itself, an empty text for its failure.
    told = F.array_distinct(F.col("violations.keyword"))
    marks = F.concat(F.array(F.lit(None).cast("string")), F.when(F.size(told) > 0, F.concat(F.array(F.lit("")), told)).otherwise(told))
    counted = judged.select("endpoint", "day", F.explode(marks).alias("keyword")).groupBy("endpoint", "day", "keyword").count()

    def number(which: Column) -> Column:
        return F.coalesce(F.max(F.when(which, F.col("count"))), F.lit(0))

    keywords = F.sort_array(F.collect_list(F.when(F.col("keyword") != "", F.struct((-F.col("count")).alias("n"), "keyword"))))
    out = counted.groupBy("endpoint", "day").agg(number(F.col("keyword").isNull()).alias("bodies"),
                                                 number(F.col("keyword") == "").alias("failed"), keywords.alias("_k"))
    return out.select("endpoint", "day", "bodies", "failed", (F.col("failed") / F.col("bodies")).alias("fail_share"),
                      F.col("_k.keyword").alias("failing_keywords"))


def unchecked_schema_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Every schema with whether it can be used, the keywords in it that are not checked, and how many requests name it."""
    tb = Tables(spark, root)
    named = tb.api_requests.groupBy("schema_name").agg(F.count(F.lit(1)).alias("_n"))
    return schema_rules(tb.json_schemas).join(named, "schema_name", "left").select(
        "schema_name", F.col("parts").isNotNull().alias("usable"), "unchecked", F.coalesce("_n", F.lit(0)).alias("requests"))


def endpoint_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Which fields each endpoint returns, in what share of its final bodies and with which JSON types.

    Fields that only expected documents name are listed too, with no bodies.
    """
    tb = Tables(spark, root)
    x = _with_final(tb, keep=("body",))
    levels = x.select(F.max(F.greatest(*[F.when(J.parse_strict(c).isNotNull(), J.nesting_depth(c)) for c in ("body", "expected_body")]))).first()[0]
    both = x.select("request_id", "endpoint", F.explode(F.array(
        J.record(expected=F.lit(False), v=J.parse_strict("body")),
        J.record(expected=F.lit(True), v=J.parse_strict("expected_body")))).alias("_doc")).select("request_id", "endpoint", "_doc.*")
    fields = document_fields(both, ["request_id", "endpoint", "expected"], "v", levels or 0)
    once = fields.groupBy("endpoint", "path", "request_id").agg(
        F.sort_array(F.collect_set(F.when(~F.col("expected"), F.col("kind")))).alias("kinds"), F.max("expected").alias("expected"))
    out = once.groupBy("endpoint", "path").agg(
        F.count(F.when(F.size("kinds") > 0, 1)).alias("bodies"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("kinds")))).alias("kinds"), F.max("expected").alias("expected"))
    # Every body has a root, so its count is that of all bodies.
    bodies = out.where("path = '' and bodies > 0").select("endpoint", F.col("bodies").alias("_all"))
    return out.join(bodies, "endpoint", "left").select("endpoint", "path", "bodies", (F.col("bodies") / F.col("_all")).alias("share"),
                                                       "kinds", "expected")


def check_required_keys(spark: SparkSession, root: str) -> DataFrame:
    """Required keys (from the request's schema) that the final body's root object lacks."""
    tb = Tables(spark, root)
    rules = schema_rules(tb.json_schemas).where("required is not null").select("schema_name", "required")
    x = _final_checks_base(tb).join(broadcast_if_small(rules), "schema_name")
    obj = J.kind("_act") == J.OBJECT
    missing = F.array_except("required", F.map_keys(J.as_map("_act")))
    status = (F.when(~F.col("_has") | ~F.coalesce(obj, F.lit(False)), "broken")
              .when(F.size(missing) == 0, "passed").otherwise("failed"))
    return x.select("request_id", status.alias("status"),
                    F.when(status != "broken", missing).alias("missing"))


def _diffs(tb: Tables) -> DataFrame:
    pairs = _with_final(tb, keep=("body",)).select("request_id", "endpoint", "expected_body", "body",
                                   F.col("response_id").isNotNull().alias("_has"))
    return D.json_diff(pairs, ["request_id", "endpoint"], "expected_body", "body", "_has",
                       levels=_levels(tb))


def json_diff(spark: SparkSession, root: str) -> DataFrame:
    """Every place where a request's final response body departs from its expected document."""
    return _diffs(Tables(spark, root)).select("request_id", "path", "kind", "expected", "actual")


def assign_priority(spark: SparkSession, root: str) -> DataFrame:
    """Each document difference with its priority from the rules of its endpoint."""
    tb = Tables(spark, root)
    return _assign(_diffs(tb), tb.priority_rules).select("request_id", "path", "endpoint", "priority")


def _prioritised(tb: Tables, reporter: Reporter = standard_reporter) -> DataFrame:
    return word_differences(_assign(_diffs(tb), tb.priority_rules), reporter)


def response_differences(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Prioritised, worded differences between expected and received documents.

    With ``out_dir`` the table is also written there, partitioned by endpoint.
    """
    out = _prioritised(Tables(spark, root)).select("request_id", "endpoint", "path", "kind", "priority",
                                                   "message")
    if out_dir is not None:
        out.write.mode("overwrite").partitionBy("endpoint").parquet(out_dir)
    return out


def difference_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Which paths differ most often per endpoint, by kind and priority."""
    tb = Tables(spark, root)
    d = _prioritised(tb)
    per_endpoint = tb.api_requests.groupBy("endpoint").agg(F.count(F.lit(1)).alias("_n"))
    g = d.groupBy("endpoint", "path", "kind", "priority").agg(
        F.count(F.lit(1)).alias("differences"), F.countDistinct("request_id").alias("requests"))
    return g.join(per_endpoint, "endpoint").select(
        "endpoint", "path", "kind", "priority", "differences", "requests",
        (F.col("requests") / F.col("_n")).alias("share"))


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """One verdict for the API check run: failed when any difference exists."""
    d = _prioritised(Tables(spark, root))
    g = d.agg(F.count(F.lit(1)).alias("differences"),
              *[F.count(F.when(F.col("priority") == p, 1)).alias(p.lower()) for p in ["P1", "P2", "P3"]])
    return g.select(F.when(F.col("differences") > 0, "failed").otherwise("passed").alias("verdict"),
                    "differences", "p1", "p2", "p3")


class QualityGateFailed(AssertionError):
    """Raised by :func:`enforce_quality_gate` when differences exist."""


def enforce_quality_gate(differences: DataFrame, sample: int = 20, only_priority: str | None = None) -> None:
    """Raise :class:`QualityGateFailed` if ``differences`` has rows (of ``only_priority``).

    Only a bounded sample of messages reaches the driver.
    """
    d = differences if only_priority is None else differences.where(F.col("priority") == only_priority)
    rows = d.select("message").limit(sample).collect()
    if rows:
        listed = "\n".join(r.message for r in rows)
        raise QualityGateFailed(f"differences found (first {len(rows)} shown):\n{listed}")


def custom_priority(spark: SparkSession, root: str, rule: PriorityRule | None = None) -> DataFrame:
    """Difference priorities from a user rule instead of the rule table.

    ``rule(endpoint, path, kind)`` returns a priority Column (NULL for the
    default P3). Without one, :func:`severity_rule` is used.
    """
    tb = Tables(spark, root)
    return assign_priority_with(_diffs(tb), rule or severity_rule).select(
        "request_id", "endpoint", "path", "kind", "priority")


def severity_rule(endpoint: Column, path: Column, kind: Column) -> Column:
    """Example rule: whole-document problems and money or status fields first."""
    leaf = F.regexp_extract(path, r"([^.\[\]]+)\]?$", 1)
    return (F.when(kind.isin(D.MISSING_DOCUMENT, D.MALFORMED), F.lit("P1"))
            .when(F.lower(leaf).isin("status", "amount", "transactionid"), F.lit("P1"))
            .when(kind == D.MISSING_KEY, F.lit("P2")))


def custom_reporter(spark: SparkSession, root: str, reporter: Reporter | None = None) -> DataFrame:
    """Differences worded by a user formatter ``reporter(priority, detail, path)``."""
    out = _prioritised(Tables(spark, root), reporter or bracket_reporter)
    return out.select("request_id", "endpoint", "path", "kind", "priority", "message")


def bracket_reporter(priority: Column, detail: Column, path: Column) -> Column:
    """Example formatter: ``[P1] path: detail``."""
    return F.format_string("[%s] %s: %s", priority,
                           F.when(path == "", F.lit("(document)")).otherwise(path), detail)


def json_attribute(spark: SparkSession, root: str, path: str = "original.amount") -> DataFrame:
    """One dotted attribute of every valid body, telling an absent key from a JSON null."""
    r = Tables(spark, root).api_responses
    v = J.parse_strict(F.col("body"))
    a = J.json_attribute(v, path)
    out = r.where(v.isNotNull()).select("response_id", a["present"].alias("present"),
                                        a["is_null"].alias("is_null"), a["value"].alias("value"))
    return out.dropDuplicates(["response_id"])


def json_pluck(spark: SparkSession, root: str, array_key: str = "beneficiaries",
               item_key: str = "name") -> DataFrame:
    """One key's values from each object of an array in every valid body."""
    r = Tables(spark, root).api_responses
    values = J.json_pluck(J.parse_strict(F.col("body")), array_key, item_key)
    out = r.select("response_id", values.alias("values")).where(F.col("values").isNotNull())
    return out.dropDuplicates(["response_id"])


def request_urls(spark: SparkSession, root: str) -> DataFrame:
    """The full URL of every API request from base, path and ordered parameters."""
    r = Tables(spark, root).api_requests
    return r.select("request_id", request_url("base_url", "path", "params").alias("url"))


def retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint: requests answered, retried, timed out, and finally as expected."""
    tb = Tables(spark, root)
    resp = tb.api_responses
    per_request = resp.groupBy("request_id").agg(
        F.size(F.collect_set("attempt")).alias("_attempts"),
        F.countDistinct(F.when(F.col("status_code").isNull(), F.col("response_id"))).alias("_timeouts"),
        F.max(F.struct("attempt", "response_id", "status_code")).alias("_f"))
    x = tb.api_requests.join(per_request, "request_id", "left")
    return x.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("_attempts") > 0, 1)).alias("answered"),
        F.count(F.when(F.col("_attempts") > 1, 1)).alias("retried"),
        F.coalesce(F.sum("_timeouts"), F.lit(0)).cast("long").alias("timeouts"),
        F.count(F.when(F.col("_f.status_code") == F.col("expected_status"), 1)).alias("final_ok"))


def response_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate latency percentiles of final responses per endpoint."""
    x = _with_final(Tables(spark, root), keep=("elapsed_ms",)).where(F.col("response_id").isNotNull())
    q = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return x.groupBy("endpoint").agg(F.count(F.lit(1)).alias("responses"), q.alias("_q")).select(
        "endpoint", "responses", *[F.col("_q")[i].cast("long").alias(n)
                                   for i, n in enumerate(["p50_ms", "p90_ms", "p99_ms"])])


def api_response_validation(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per API check: status code, well-formed body, schema and differences.

    Each request becomes one row to compare plus one summary row that carries
    its status and body verdicts through the comparison; a group-by then
    counts each request's differences. Schema verdicts join by request.
    """
    tb = Tables(spark, root)
    levels = _levels(tb)
    x = _final_checks_base(tb)
    judged = violations(x.where("_act is not null and schema_name is not null"), ["request_id"], "schema_name", "_act",
                        schema_rules(tb.json_schemas))
    judged = judged.where("has_schema").select("request_id", (F.size("violations") == 0).alias("schema_valid"))
    body_valid = F.col("_act").isNotNull()
    status_ok = F.coalesce(F.col("status_code") == F.col("expected_status"), F.lit(False))
    whole = (F.when(~F.col("_has"), F.lit(D.MISSING_DOCUMENT))
             .when(F.col("_exp").isNull() | F.col("_act").isNull(), F.lit(D.MALFORMED)))
    null_v = F.lit(None).cast("variant")
    keys = ["request_id", "endpoint", "_has", "status_ok", "body_valid", "_summary"]
    seeded = x.select(
        "request_id", "endpoint", "_has", status_ok.alias("status_ok"), body_valid.alias("body_valid"),
        F.explode(F.array(
            J.record(summary=F.lit(False), e=F.col("_exp"), a=F.when(F.col("_has"), F.col("_act")), kind=whole),
            J.record(summary=F.lit(True), e=null_v, a=null_v, kind=F.lit("summary")))).alias("_s"))
    seeded = seeded.select(*keys[:-1], F.col("_s.summary").alias("_summary"), F.col("_s.e").alias("_e"),
                           F.col("_s.a").alias("_a"), F.col("_s.kind").alias("_kind"))
    walked = D.diff_variants(seeded, keys, "_e", "_a", levels, kind=F.col("_kind"))
    ranked = _assign(walked, tb.priority_rules)
    per_request = ranked.groupBy(*keys[:-1]).agg(
        F.count(F.when(~F.col("_summary"), 1)).alias("_d"),
        F.count(F.when(~F.col("_summary") & (F.col("priority") == "P1"), 1)).alias("_p1"))
    diffs = F.when(F.col("body_valid"), F.col("_d")).cast("long")
    p1 = F.when(F.col("body_valid"), F.col("_p1")).cast("long")
    status = (F.when(~F.col("_has"), "broken")
              .when(F.col("status_ok") & F.col("body_valid") & F.coalesce(F.col("schema_valid"), F.lit(True))
                    & (diffs == 0), "passed").otherwise("failed"))
    return per_request.join(judged, "request_id", "left").select("request_id", "endpoint", status.alias("status"), "status_ok", "body_valid",
                              "schema_valid", diffs.alias("differences"), p1.alias("p1_differences"))


def validate_api_responses(spark: SparkSession, root: str, out_dir: str, run_id: str,
                           fail_on_p1: bool = True) -> DataFrame:
    """The API check job: write the prioritised differences, append one check
    result per request to the results store, and fail on any P1 difference.

    Differences go to ``out_dir/differences``; check results to
    ``out_dir/check_results`` partitioned by ``run_id`` (a rerun replaces its
    own run only). Returns the stored validation table.
    """
    from strata.sources.results_store import append_check_results
    diffs = response_differences(spark, root, os.path.join(out_dir, "differences"))
    validation = api_response_validation(spark, root)
    stored = os.path.join(out_dir, "validation")
    validation.write.mode("overwrite").parquet(stored)
    validation = spark.read.parquet(stored)
    append_check_results(
        validation.select(F.concat(F.lit("api-"), F.col("request_id").cast("string")).alias("check_id"),
                          F.col("endpoint").alias("check_name"), F.lit("API").alias("epic"),
                          F.col("endpoint").alias("feature"), F.lit("response").alias("story"),
                          "status", F.lit(None).cast("string").alias("message")),
        os.path.join(out_dir, "check_results"), run_id)
    if fail_on_p1:
        enforce_quality_gate(spark.read.parquet(os.path.join(out_dir, "differences")), only_priority="P1")
    return validation
