"""Scrape text parsing and record assembly on hand-built exposition bodies."""

from __future__ import annotations

import math

from fleetmeter.operators.scrapes import explode_samples, scrape_to_telemetry

# Made-up exporter and server bodies for the test; ids and values are invented.
GPU_BODY = "\n".join([
    "# HELP DCGM_FI_DEV_GPU_UTIL GPU utilization.",
    "# TYPE DCGM_FI_DEV_GPU_UTIL gauge",
    'DCGM_FI_DEV_GPU_UTIL{gpu="0",UUID="GPU-aaaa",Hostname="h,1"} 87',
    'DCGM_FI_DEV_GPU_UTIL{gpu="1",UUID="GPU-bbbb"} 12',
    'DCGM_FI_DEV_POWER_USAGE{gpu="0",UUID="GPU-aaaa"} 71.4 1700000000000\r',
    '  DCGM_FI_DEV_TOTAL_ENERGY_CONSUMPTION{gpu="0",UUID="GPU-aaaa"} 123456789',
    'DCGM_FI_DEV_FB_USED{gpu="0",UUID="GPU-aaaa",note="a \\"q\\" {x}"} 18250',
    'DCGM_FI_DEV_GPU_TEMP{gpu="0",UUID="GPU-aaaa"} NaN',
    'DCGM_FI_PROF_SM_ACTIVE{gpu="0",UUID="GPU-aaaa"} not_a_number',
    "",
])
SERVER_BODY = "\n".join([
    'vllm:num_requests_running{model_name="m"} 12.0',
    'vllm:num_requests_waiting{model_name="m"} 3.0',
    'vllm:num_requests_waiting{model_name="m:lora"} 1.0',
    'vllm:kv_cache_usage_perc{model_name="m"} 0.62',
    'vllm:prompt_tokens_total{model_name="m"} 1500000.0',
    'vllm:generation_tokens_total{model_name="m"} 845000.0',
    'vllm:time_to_first_token_seconds_sum{model_name="m"} 120',
    'vllm:time_to_first_token_seconds_count{model_name="m"} 1000',
    'vllm:time_per_output_token_seconds_sum{model_name="m"} 200',
    'vllm:time_per_output_token_seconds_count{model_name="m"} 10000',
    'vllm:e2e_request_latency_seconds_sum{model_name="m"} 5000',
    'vllm:e2e_request_latency_seconds_count{model_name="m"} 1000',
    'vllm:e2e_request_latency_seconds_count{model_name="m",a="1",a="2"} +Inf',
    "up 1",
])


def _scrapes(spark, rows):
    return spark.createDataFrame(rows, "deployment_id string, model_id string, ts long, source string, body string")


def test_samples_lines_labels_and_values(spark):
    df = _scrapes(spark, [("d", "m", 1000, "dcgm", GPU_BODY), ("d", "m", 1000, "dcgm", GPU_BODY)])
    rows = {r.line_no: r for r in explode_samples(df).collect()}
    assert sorted(rows) == [3, 4, 5, 6, 7, 8]          # comments, blank and non-numeric lines give nothing
    assert rows[3].labels == {"gpu": "0", "UUID": "GPU-aaaa", "Hostname": "h,1"}
    assert rows[5].value == 71.4                        # trailing CR and timestamp ignored
    assert rows[6].metric == "DCGM_FI_DEV_TOTAL_ENERGY_CONSUMPTION"   # leading spaces trimmed
    assert rows[7].labels["note"] == 'a "q" {x}'
    assert math.isnan(rows[8].value)


def test_repeated_label_keeps_last_and_infinity(spark):
    df = _scrapes(spark, [("d", "m", 1000, "vllm", SERVER_BODY)])
    rows = {r.line_no: r for r in explode_samples(df).collect()}
    assert rows[13].labels == {"model_name": "m", "a": "2"}
    assert rows[13].value == math.inf
    assert rows[14].labels == {}


def test_record_mapping(spark):
    df = _scrapes(spark, [("d", "m", 1000, "dcgm", GPU_BODY), ("d", "m", 1000, "vllm", SERVER_BODY)])
    (r,) = scrape_to_telemetry(df).collect()
    assert r.gpu_uuid == "GPU-aaaa" and r.gpu_model == "NVIDIA L4"
    assert (r.gpu_util_pct, r.power_watts, r.energy_mj, r.fb_used_mib) == (87.0, 71.4, 123456789, 18250.0)
    assert r.temp_celsius == 0.0                        # only a NaN sample: missing
    assert (r.num_requests_running, r.num_requests_waiting) == (12, 4)
    assert (r.prompt_tokens_total, r.generation_tokens_total) == (1500000, 845000)
    assert r.kv_cache_usage_perc == 0.62
    assert (r.ttft_seconds, r.inter_token_latency_s, r.e2e_latency_seconds) == (0.12, 0.02, 5.0)


def test_empty_scrapes_give_one_zero_record(spark):
    df = _scrapes(spark, [("d", "m", 5, "dcgm", ""), ("d", "m", 5, "vllm", "")])
    (r,) = scrape_to_telemetry(df).collect()
    assert r.gpu_uuid == "GPU-unknown" and r.gpu_util_pct == 0.0 and r.num_requests_running == 0
    assert r.ttft_seconds == 0.0 and r.energy_mj == 0


def test_lower_case_uuid_and_cache_fallback(spark):
    gpu = 'DCGM_FI_DEV_GPU_UTIL{gpu="0",uuid="GPU-lower"} 5'
    server = 'vllm:gpu_cache_usage_perc{model_name="m"} 0\nvllm:kv_cache_usage_perc{model_name="m"} 0.5'
    df = _scrapes(spark, [("d", "m", 7, "dcgm", gpu), ("d", "m", 7, "vllm", server)])
    (r,) = scrape_to_telemetry(df).collect()
    assert r.gpu_uuid == "GPU-lower"
    assert r.kv_cache_usage_perc == 0.0                 # presence decides: a real 0 wins


def test_labels_with_spaces_and_replacement_characters(spark):
    # Made-up lines: label values with spaces, "$1" and a backslash must come through whole,
    # spaces around '=' are allowed, and a line whose value is missing is not a sample.
    body = "\n".join([
        'm1{a="x y  z",b = "$1 \\\\ $2"} 5 1700000000000',
        'm2{c="} 7"} 8',
        'm3 9',
        'm4{a="1"}',
        'm5 {a="1"} 2',
    ])
    df = _scrapes(spark, [("d", "m", 1000, "dcgm", body)])
    rows = {r.line_no: r for r in explode_samples(df).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].labels == {"a": "x y  z", "b": "$1 \\ $2"} and rows[1].value == 5
    assert rows[2].labels == {"c": "} 7"} and rows[2].value == 8
    assert rows[3].metric == "m3" and rows[3].labels == {} and rows[3].value == 9
