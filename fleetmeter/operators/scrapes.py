"""Metric scrape text to samples and to telemetry records.

Parsing uses built-in functions only (split, posexplode, regular expressions and higher-order
array functions), so it runs inside the scan's tasks with whole-stage code generation. The
record assembly is two aggregations, per (scrape pass, source, metric) and per scrape pass,
both served by one hash shuffle of the scrape rows on the pass key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter import schema as S
from fleetmeter.functions.rows import keep_rows

PASS_KEY = ("deployment_id", "model_id", "ts")
DEFAULT_GPU_MODEL = "NVIDIA L4"

# A sample line: NAME, optional {LABELS} (quoted values may hold commas, braces and \"), then
# VALUE and an optional timestamp, separated by white space.
# Possessive repeats keep the matcher from recursing, so labels may be of any length.
SAMPLE_LINE = r'^([^\s{]++)(?:\{((?:[^"}]++|"(?:[^"\\]++|\\.)*+")*+)\})?\s+(\S+)(?:\s+\S+)?$'
# One label pair inside the braces.
LABEL_PAIR = r'([^\s=,{}"]++)\s*+=\s*+"((?:[^"\\]++|\\.)*+)"'
# Accepted sample values: decimal or exponent numbers, NaN and signed infinities.
NUMBER = r'^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'

# Telemetry field <- (source, metric, rule, decimals). 'first' is the value on the metric's
# earliest line, 'sum' adds all its lines, 'mean' is summed _sum over summed _count; None
# decimals truncates to an integer.
FIELD_MAP = [
    ("gpu_util_pct", "dcgm", "DCGM_FI_DEV_GPU_UTIL", "first", 2),
    ("sm_active_ratio", "dcgm", "DCGM_FI_PROF_SM_ACTIVE", "first", 4),
    ("tensor_active_ratio", "dcgm", "DCGM_FI_PROF_PIPE_TENSOR_ACTIVE", "first", 4),
    ("dram_active_ratio", "dcgm", "DCGM_FI_PROF_DRAM_ACTIVE", "first", 4),
    ("fb_used_mib", "dcgm", "DCGM_FI_DEV_FB_USED", "first", 1),
    ("power_watts", "dcgm", "DCGM_FI_DEV_POWER_USAGE", "first", 2),
    ("energy_mj", "dcgm", "DCGM_FI_DEV_TOTAL_ENERGY_CONSUMPTION", "first", None),
    ("temp_celsius", "dcgm", "DCGM_FI_DEV_GPU_TEMP", "first", 2),
    ("num_requests_running", "vllm", "vllm:num_requests_running", "sum", None),
    ("num_requests_waiting", "vllm", "vllm:num_requests_waiting", "sum", None),
    ("prompt_tokens_total", "vllm", "vllm:prompt_tokens_total", "sum", None),
    ("generation_tokens_total", "vllm", "vllm:generation_tokens_total", "sum", None),
    ("ttft_seconds", "vllm", "vllm:time_to_first_token_seconds", "mean", 4),
    ("inter_token_latency_s", "vllm", "vllm:time_per_output_token_seconds", "mean", 5),
    ("e2e_latency_seconds", "vllm", "vllm:e2e_request_latency_seconds", "mean", 3),
]
# KV-cache use: the first metric present wins (presence decides, so a real 0 wins).
KV_CACHE_METRICS = ("vllm:gpu_cache_usage_perc", "vllm:kv_cache_usage_perc")
KV_CACHE_DECIMALS = 4
# Device id labels, in order of preference.
UUID_LABELS = ("UUID", "uuid")


def _labels_map(text: Column) -> Column:
    """Label text to a map; quoted \\" and \\\\ unescaped; a repeated name keeps its last value.

    The array lambdas (unescaping, last-wins) only run for the rare label texts that need
    them: one with a backslash, or with a repeated name."""
    names = F.regexp_extract_all(text, F.lit(LABEL_PAIR), 1)
    raw = F.regexp_extract_all(text, F.lit(LABEL_PAIR), 2)
    values = F.when(F.instr(text, "\\") > 0,
                    F.transform(raw, lambda v: F.regexp_replace(v, r"\\(.)", "$1"))).otherwise(raw)
    entries = F.transform(names, lambda n, i: F.struct(n.alias("k"), values[i].alias("v")))
    last_only = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["k"]))
    distinct = F.size(F.array_distinct(names)) == F.size(names)
    return F.when(distinct, F.map_from_arrays(names, values)).otherwise(F.map_from_entries(last_only))


def _parse_value(token: Column) -> Column:
    return (F.when(token == "NaN", F.lit(float("nan")))
             .when(token == "+Inf", F.lit(float("inf")))
             .when(token == "-Inf", F.lit(float("-inf")))
             .when(token.rlike(NUMBER), token.try_cast("double")))


def scrape_lines(scrapes: DataFrame) -> DataFrame:
    """Every line of every distinct scrape row, parsed. Rows that are not samples keep NULL
    metric and value, so a scrape pass with empty bodies still yields its key."""
    spark = scrapes.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    # One hash shuffle on the scrape pass serves the repeat removal and both aggregation levels
    # of `assemble_telemetry`; a fixed partition count keeps the text parsing on every core.
    rows = (scrapes.select(*S.SCRAPE_SCHEMA.fieldNames()) if scrapes.isStreaming else
            scrapes.select(*S.SCRAPE_SCHEMA.fieldNames()).repartition(parts, *PASS_KEY)).dropDuplicates()
    exploded = rows.select(*PASS_KEY, "source", F.posexplode(F.split("body", "\n")).alias("pos", "raw"))
    line = F.regexp_replace("raw", r"^\s+|\s+$", "")
    # Blank and comment lines never reach the sample pattern. The pattern runs once per line: a
    # match is rewritten to " NAME VALUE LABELS". Lines are trimmed, so only a rewritten line
    # starts with a space, and NAME and VALUE hold no white space, so splitting at the first
    # three spaces gives the three groups exactly (LABELS keeps any spaces of its own).
    candidate = (line != "") & ~line.startswith("#")
    staged = exploded.select(
        *PASS_KEY, "source", (F.col("pos") + 1).cast("int").alias("line_no"),
        F.when(candidate, F.regexp_replace(line, SAMPLE_LINE, " $1 $3 $2")).alias("_m"))
    split = staged.select(*PASS_KEY, "source", "line_no", F.col("_m").startswith(" ").alias("_matched"),
                          F.split("_m", " ", 4).alias("_f"))
    matched, fields = F.col("_matched"), F.col("_f")
    parsed = split.select(
        *PASS_KEY, "source", "line_no",
        F.when(matched, fields[1]).otherwise(F.lit("")).alias("_name"),
        F.when(matched, fields[3]).alias("_labels"),
        F.when(matched, _parse_value(fields[2])).alias("_value"))
    is_sample = (F.col("_name") != "") & F.col("_value").isNotNull()
    return parsed.select(
        *PASS_KEY, "source", "line_no",
        F.when(is_sample, F.col("_name")).alias("metric"),
        F.when(is_sample, _labels_map(F.col("_labels"))).alias("labels"),
        F.when(is_sample, F.col("_value")).alias("value"))


def explode_samples(scrapes: DataFrame) -> DataFrame:
    """One row per sample line: metric name, label map and numeric value."""
    lines = scrape_lines(scrapes)
    return keep_rows(lines, F.col("metric").isNotNull(), lines.columns)


def assemble_telemetry(lines: DataFrame, gpu_model: str = DEFAULT_GPU_MODEL) -> DataFrame:
    """Scrape lines (from `scrape_lines`) to one 21-field record per (deployment_id, model_id,
    ts). Non-finite samples are ignored; a missing metric gives 0."""
    v = F.col("value")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    lines = lines.withColumns({c: F.when(finite, F.col(c)) for c in ("metric", "labels", "value")})
    uuid = F.coalesce(*[F.nullif(F.try_element_at("labels", F.lit(k)), F.lit("")) for k in UUID_LABELS])
    lines = lines.withColumn("_uuid", F.when(F.col("source") == "dcgm", uuid))
    uuid_line = F.when(F.col("_uuid").isNotNull(), F.col("line_no"))
    per_metric = lines.groupBy(*PASS_KEY, "source", "metric").agg(
        F.min("line_no").alias("first_line"),
        F.min_by("value", "line_no").alias("first_value"),
        F.sum("value").alias("total"),
        F.min(uuid_line).alias("uuid_line"),
        F.min_by("_uuid", uuid_line).alias("uuid"))

    def pick(source: str, metric: str, what: str) -> Column:
        return F.max(F.when((F.col("source") == source) & (F.col("metric") == metric), F.col(what)))

    aggs = []
    for field, source, metric, rule, _ in FIELD_MAP:
        if rule == "first":
            aggs.append(pick(source, metric, "first_value").alias(field))
        elif rule == "sum":
            aggs.append(pick(source, metric, "total").alias(field))
        else:
            aggs.append(pick(source, f"{metric}_sum", "total").alias(f"{field}__sum"))
            aggs.append(pick(source, f"{metric}_count", "total").alias(f"{field}__count"))
    aggs += [pick("vllm", m, "first_value").alias(f"_kv{i}") for i, m in enumerate(KV_CACHE_METRICS)]
    has_uuid = (F.col("source") == "dcgm") & F.col("uuid").isNotNull()
    aggs.append(F.min_by("uuid", F.when(has_uuid, F.struct("first_line", "uuid_line"))).alias("gpu_uuid"))
    per_pass = per_metric.groupBy(*PASS_KEY).agg(*aggs)

    out = {}
    for field, _, _, rule, decimals in FIELD_MAP:
        if rule == "mean":
            s, c = F.col(f"{field}__sum"), F.col(f"{field}__count")
            raw = F.when(c > 0, s / c).otherwise(F.lit(0.0))
        else:
            raw = F.coalesce(F.col(field), F.lit(0.0))
        dtype = S.TELEMETRY_TYPES[field].simpleString()
        out[field] = (raw.try_cast(dtype) if decimals is None else F.bround(raw, decimals)).alias(field)
    kv = F.coalesce(*[F.col(f"_kv{i}") for i in range(len(KV_CACHE_METRICS))], F.lit(0.0))
    out["kv_cache_usage_perc"] = F.bround(kv, KV_CACHE_DECIMALS).alias("kv_cache_usage_perc")
    out["gpu_uuid"] = F.coalesce("gpu_uuid", F.lit(S.UNKNOWN_GPU)).alias("gpu_uuid")
    out["gpu_model"] = F.lit(gpu_model).alias("gpu_model")
    for k in ("deployment_id", "model_id", "ts"):
        out[k] = F.col(k)
    return per_pass.select(*[out[c] for c in S.TELEMETRY_COLUMNS])


def scrape_to_telemetry(scrapes: DataFrame, gpu_model: str = DEFAULT_GPU_MODEL) -> DataFrame:
    return assemble_telemetry(scrape_lines(scrapes), gpu_model)
