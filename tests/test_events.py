"""Tests for reading and writing JSON event logs. The malformed documents are synthetic."""

import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyhouse.jobs import event_log
from tallyhouse.operators.events import parse_log, with_details_as_text
from tallyhouse.plans import events, stock_sql, streams
from tallyhouse.sources.tables import table_path
from tests.support import at, collect_sorted_rows, run_sql, table


def collect_parsed_column(spark, bodies: list, column: str) -> list:
    parsed_df = parse_log(table(spark, "event_log", enumerate(bodies)))
    return [value for _, value in collect_sorted_rows(parsed_df, "log_id", column)]


def test_body_must_be_a_single_valid_json_object(spark):
    valid = ["{}", ' \t{"a": [1, {"b": null}]}\r\n', '{"a": "}"}']
    invalid = [
        None,
        "",
        "503",
        "null",
        "[{}]",
        '"{}"',
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += [
        '{"a": 1,}',
        '{"a": 01}',
        "{} x",
        "{}{}",
        "{},{}",
        "{},1]",
        "{}]",
        "{} // note",
    ]
    expected = [True] * len(valid) + [False] * len(invalid)
    assert collect_parsed_column(spark, valid + invalid, "parsed") == expected


def test_numeric_field_must_be_an_unquoted_64_bit_integer(spark):
    cases = {"7": 7, "-9223372036854775808": -(2**63), "9223372036854775807": 2**63 - 1}
    cases |= dict.fromkeys(
        ["9223372036854775808", '"7"', "7.0", "7e0", "true", "[7]", "null"]
    )
    bodies = [f'{{"producto\\u005fid": {text}}}' for text in cases]
    assert collect_parsed_column(spark, bodies, "product_id") == list(cases.values())


def test_timestamp_must_be_valid_and_include_utc_offset(spark):
    cases = {
        "2026-03-08T02:30:00Z": at("2026-03-08T02:30"),
        "2026-06-26T11:13:34-05:00": at("2026-06-26T16:13:34"),
        "2026-06-26T11:13:34.28+0530": at("2026-06-26T05:43:34.280"),
        "2026-06-26T11:13:34,1234567Z": at("2026-06-26T11:13:34.123456"),
        "2026-06-26T11:13+01": at("2026-06-26T10:13"),
        "20260626T111334Z": at("2026-06-26T11:13:34"),
        "2026-W01-1T11:13:34Z": at("2025-12-29T11:13:34"),
        "2026W537T111334Z": at("2027-01-03T11:13:34"),
        "2026-177T11:13:34Z": at("2026-06-26T11:13:34"),
    }
    cases |= dict.fromkeys(["2025-W53-1T11:13Z", "2026-366T11:13Z", "2026-000T11:13Z"])
    cases |= dict.fromkeys(
        ["2026-06-26T11:13:34", "2026-06-26", "2026-02-30T00:00:00Z", "now"]
    )
    cases |= dict.fromkeys(
        ["2026-06-26T25:00:00Z", "2026-06-26T11:13:34Z\n", 1782472414]
    )
    cases |= dict.fromkeys(
        ["2026-0626T11:1334Z", "2026-06-26T11:1334Z", "20260626T1113:34Z"]
    )
    bodies = [json.dumps({"fecha_evento": text}) for text in cases]
    assert collect_parsed_column(spark, bodies, "event_time") == list(cases.values())


def parse_json_object(body: str | None) -> dict | None:
    try:
        document = json.loads(body, parse_float=Decimal)
    except (TypeError, ValueError):
        return None
    return document if isinstance(document, dict) else None


@pytest.mark.parametrize("extract", ["sample_dir", "unruly_dir", "empty_dir"])
def test_ingested_events_match_source_json(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    raw_rows = pq.read_table(table_path(data_dir, "event_log")).to_pylist()
    ingested_df = events.ingest_event_log(spark, data_dir)
    events_by_id = {row["log_id"]: row for row in ingested_df.toArrow().to_pylist()}
    assert ingested_df.count() == len(raw_rows)

    envelope = {
        "event_type": "tipo_evento",
        "user_name": "usuario",
        "source_ip": "ip_origen",
    }
    for raw in raw_rows:
        row, document = events_by_id[raw["log_id"]], parse_json_object(raw["body"])
        assert row["parsed"] == (document is not None)
        fields = document or {}
        for column, field in envelope.items():
            assert row[column] == (
                fields[field] if isinstance(fields.get(field), str) else None
            )
        details = fields.get("detalles")
        assert (row["details"] is None) == (details is None)
        assert json.loads(row["details"] or "null", parse_float=Decimal) == details
        assert row["detail_fields"] == (
            len(details) if isinstance(details, dict) else None
        )

    valid_df = ingested_df.filter("parsed").drop("parsed", "detail_fields")
    assert collect_sorted_rows(
        streams.stream_event_log(spark, data_dir)
    ) == collect_sorted_rows(valid_df)


def test_jsonl_and_json_array_files_load_with_consecutive_ids(store, tmp_path):
    files = {
        "lines/b.jsonl": '{"producto_id": 3}\n',
        "lines/a.jsonl": '{"producto_id": 1}\ncut {\n',
        "arrays/a.json": '[\n {"producto_id": 4,\n  "detalles": {"x": [1]}},\n "{}"\n]\n',
        "arrays/b.json": '[{"producto_id": 6}',
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    event_log.ingest_log_files(store, str(tmp_path / "lines"))
    state = event_log.ingest_log_files(store, str(tmp_path / "arrays"), arrays=True)

    events_df = state.read(event_log.EVENTS).selectExpr(
        "log_id", "product_id", "to_json(details)"
    )
    assert collect_sorted_rows(events_df) == [
        (1, 1, None),
        (3, 3, None),
        (4, 4, '{"x":[1]}'),
    ]
    assert collect_sorted_rows(state.read(event_log.QUARANTINE)) == [
        (2, "cut {"),
        (5, '"{}"'),
        (6, files["arrays/b.json"]),
    ]


@pytest.mark.parametrize("arrays", [False, True])
def test_file_ingestion_is_idempotent_and_preserves_numeric_precision(
    store, tmp_path, arrays
):
    payloads = [
        '{"a":1e400,"b":[-1.5E-400,7],"c":"1e5 \\" 2e2"}',
        "1234567890" * 4 + "123",
    ]
    for name, payload in zip(["a [1].json", "b.json"], payloads, strict=True):
        document = f'{{"detalles": {payload}}}'
        (tmp_path / name).write_text(f"[{document}]" if arrays else document)
        event_log.ingest_log_files(store, str(tmp_path / "*.json"), arrays)
    state = event_log.ingest_log_files(store, str(tmp_path / "*.json"), arrays)
    events_df = with_details_as_text(state.read(event_log.EVENTS))
    assert collect_sorted_rows(events_df, "log_id", "details") == list(
        enumerate(payloads, start=1)
    )


@pytest.mark.parametrize("extract", ["unruly_dir", "empty_dir"])
def test_exported_alerts_match_low_stock_products(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    exported = collect_sorted_rows(events.export_alert_documents(spark, data_dir))
    low_stock = (
        run_sql(stock_sql.LOW_STOCK_ALERTS, data_dir).sort_by("product_id").to_pylist()
    )

    for (*fields, document), product in zip(exported, low_stock, strict=True):
        expected_details = [product["total_stock"], product["min_stock"], False]
        assert fields == [
            product["product_id"],
            at("2026-07-01T06:00"),
            "ALERTA_STOCK_BAJO",
            *expected_details,
        ]
        alert = json.loads(document)
        assert alert["fecha_evento"] == "2026-07-01T06:00:00Z"
        assert list(alert["detalles"].values()) == expected_details
