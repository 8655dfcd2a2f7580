"""The fixed telemetry contract and the shared key and constant definitions."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21-field telemetry record, in contract order.
TELEMETRY_SCHEMA = T.StructType(
    [
        T.StructField("deployment_id", T.StringType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("gpu_uuid", T.StringType()),
        T.StructField("gpu_model", T.StringType()),
        T.StructField("ts", T.LongType(), metadata={"kind": "time", "unit": "epoch_ms"}),
        T.StructField("gpu_util_pct", T.DoubleType(), metadata={"kind": "gauge", "unit": "percent"}),
        T.StructField("sm_active_ratio", T.DoubleType(), metadata={"kind": "gauge"}),
        T.StructField("tensor_active_ratio", T.DoubleType(), metadata={"kind": "gauge"}),
        T.StructField("dram_active_ratio", T.DoubleType(), metadata={"kind": "gauge"}),
        T.StructField("fb_used_mib", T.DoubleType(), metadata={"kind": "gauge", "unit": "MiB"}),
        T.StructField("power_watts", T.DoubleType(), metadata={"kind": "gauge", "unit": "W"}),
        T.StructField("energy_mj", T.LongType(), metadata={"kind": "counter", "unit": "mJ"}),
        T.StructField("temp_celsius", T.DoubleType(), metadata={"kind": "gauge", "unit": "C"}),
        T.StructField("num_requests_running", T.IntegerType(), metadata={"kind": "gauge"}),
        T.StructField("num_requests_waiting", T.IntegerType(), metadata={"kind": "gauge"}),
        T.StructField("kv_cache_usage_perc", T.DoubleType(), metadata={"kind": "gauge"}),
        T.StructField("prompt_tokens_total", T.LongType(), metadata={"kind": "counter"}),
        T.StructField("generation_tokens_total", T.LongType(), metadata={"kind": "counter"}),
        T.StructField("ttft_seconds", T.DoubleType(), metadata={"kind": "histogram_mean", "unit": "s"}),
        T.StructField("inter_token_latency_s", T.DoubleType(), metadata={"kind": "histogram_mean", "unit": "s"}),
        T.StructField("e2e_latency_seconds", T.DoubleType(), metadata={"kind": "histogram_mean", "unit": "s"}),
    ]
)
TELEMETRY_COLUMNS = [f.name for f in TELEMETRY_SCHEMA.fields]
TELEMETRY_TYPES = {f.name: f.dataType for f in TELEMETRY_SCHEMA.fields}

# Fields every conforming record must carry, non-null.
REQUIRED_FIELDS = (
    "deployment_id",
    "model_id",
    "gpu_uuid",
    "gpu_model",
    "ts",
    "gpu_util_pct",
    "num_requests_running",
    "generation_tokens_total",
    "energy_mj",
    "prompt_tokens_total",
)
OPTIONAL_FIELDS = tuple(c for c in TELEMETRY_COLUMNS if c not in REQUIRED_FIELDS)

# A GPU series: one device of one deployment ("GPU-unknown" is one series per deployment).
SERIES_KEY = ("deployment_id", "gpu_uuid")
UNKNOWN_GPU = "GPU-unknown"

# Monitoring defaults: 15 s tumbling windows and a 5 s watermark.
WINDOW_SECONDS = 15
WATERMARK_DELAY = "5 seconds"

# Topic message layout as a consumer reads it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("publish_ts", T.TimestampType()),
    ]
)

# Raw metric scrapes: one exposition body per endpoint and scrape pass.
SCRAPE_SCHEMA = T.StructType(
    [
        T.StructField("deployment_id", T.StringType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

SWEEP_SCHEMA = T.StructType([T.StructField("run_id", T.StringType()), *TELEMETRY_SCHEMA.fields])

FRONTIER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("concurrency", T.IntegerType()),
        T.StructField("power_w", T.DoubleType()),
        T.StructField("useful_tok_s", T.DoubleType()),
        T.StructField("gen_tok_s", T.DoubleType()),
        T.StructField("j_per_1k", T.LongType()),
        T.StructField("j_per_1k_gen_only", T.LongType()),
        T.StructField("j_per_1k_counter", T.LongType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("gpu_model", T.StringType()),
        T.StructField("tdp_w", T.DoubleType()),
        T.StructField("peak_flops", T.DoubleType()),
        T.StructField("peak_bw", T.DoubleType()),
    ]
)

SPECS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("n_params", T.DoubleType()),
        T.StructField("bytes_per_param", T.IntegerType()),
        T.StructField("peak_flops", T.DoubleType()),
        T.StructField("peak_bw", T.DoubleType()),
    ]
)
