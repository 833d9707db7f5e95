"""Jobs that post batches of stock requests to the state store.

Every job appends to ``stock_ledger`` and uses the appended rows to derive the ``inventory`` updates,
the ``stock_audit`` trail, ``request_quarantine`` and any new purchases and sales. All writes are
committed atomically. Requests already in the ledger are skipped, so posting is idempotent and a
batch with an unknown outcome can safely be retried.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, isnotnull, isnull, lit, when, zeroifnull

from tallyhouse.functions.money import extended_price
from tallyhouse.functions.text import first_matching_label
from tallyhouse.operators import cancellations
from tallyhouse.operators.keys import get_max_keys, allocate_keys
from tallyhouse.operators.ledger import (
    STOCK_KEY,
    audit_inventory_changes,
    build_audit_trail,
    get_changed_inventory,
    is_accepted,
    get_rejected_movements,
)
from tallyhouse.operators.merge import get_new_rows
from tallyhouse.operators.movements import (
    DOCUMENT_COLUMNS,
    to_direct_movements,
    filter_by_kind,
    returned_lines,
)
from tallyhouse.operators.replay import (
    replay,
    replay_additions,
    replay_counts,
    replay_sales,
)
from tallyhouse.operators.skew import prepare_for_skew_join
from tallyhouse.session import run_in_parallel
from tallyhouse.sources import schemas
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Transaction, Snapshot, Store
from tallyhouse.sources.tables import conform_to_schema
from tallyhouse.vocabulary import (
    ADJUST,
    CANCEL,
    CANCELLED,
    COMPLETED,
    NO_SALE,
    PURCHASE,
    SALE,
    TRANSFER,
)

LEDGER = "stock_ledger"
AUDIT = "stock_audit"
QUARANTINE = "request_quarantine"
CANCELLATIONS = "invoice_cancellations"
CANCELLATION_QUARANTINE = "cancellation_quarantine"
COUNT_AUDIT = "count_audit"
RECORDED_SALES = "recorded_sales"
CANCELLED_SALES = "cancelled_sales"


def _as_purchases(accepted: DataFrame) -> DataFrame:
    return accepted.withColumns(
        {
            "total": zeroifnull(extended_price()).cast(schemas.MONEY),
            "subtotal": extended_price(),
            "purchased_at": col("ts"),
            "changed_at": col("ts"),
        }
    )


def _as_sales(accepted: DataFrame) -> DataFrame:
    return accepted.withColumns(
        {
            "total": extended_price().cast(schemas.MONEY),
            "subtotal": extended_price(),
            "status": when(isnull("cancelled_by"), COMPLETED).otherwise(CANCELLED),
            "sold_at": col("ts"),
            "recorded_at": col("ts"),
        }
    )


@dataclass(frozen=True)
class _DocumentSpec:
    """Defines the header and single line item written for an accepted request of a given kind."""

    kind: str
    key: str
    headers: str
    lines: str
    describe: Callable[[DataFrame], DataFrame]


_PURCHASES = _DocumentSpec(
    PURCHASE, "purchase_id", "purchases", "purchase_lines", _as_purchases
)
_SALES = _DocumentSpec(SALE, "sale_id", "sale_headers", "sale_details", _as_sales)


@dataclass(frozen=True)
class Posting:
    """The output of one batch: ledger rows, new documents by kind, and quarantined rows."""

    ledger: DataFrame
    documents: dict[str, DataFrame]
    quarantined: DataFrame

    def receipts(self, kind: str) -> DataFrame:
        """Return one row per purchase or sale request, with its document or rejection reason."""
        rejected = get_rejected_movements(filter_by_kind(self.ledger, kind)).drop(
            "line_id", "stock_after"
        )
        return self.documents[kind].unionByName(rejected, allowMissingColumns=True)


def post_requests(
    store: Store,
    requests: DataFrame,
    cancel_recorded: bool = False,
    by_invoice: bool = False,
) -> Posting:
    """Post a batch of requests of all kinds, in (ts, seq) order.

    By default, cancellations only match sales from the initial load, by sale id. Any other
    cancellation is quarantined with a reason and can be resubmitted.

    With ``by_invoice``, a cancellation without an id matches every active sale with its invoice
    number stored up to that point, including in this batch, and the returned stock is available to
    later requests. Each cancellation's outcome is then final, whether or not it matched. In both
    modes, results are independent of batch boundaries.

    ``cancel_recorded`` implies ``by_invoice`` and also accepts ids assigned by earlier batches.
    """
    with store.publish() as draft:
        unposted = _filter_unposted(draft, requests)
        allowed = isnotnull("sale_id") if cancel_recorded else _is_initial_sale(draft)
        if by_invoice or cancel_recorded:
            return _post_with_invoices(draft, unposted, allowed)
        returns, noop_cancels = _cancel(
            draft, filter_by_kind(unposted, CANCEL), allowed
        )
        ledger = replay(draft.read("inventory"), _build_movements(unposted, returns))
        return _post(draft, ledger, (_PURCHASES, _SALES), noop_cancels)


def request_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return the outcome of every request posted with ``by_invoice``, across all batches."""
    return cancellations.build_request_outcomes(
        snapshot.read(LEDGER, schemas.STOCK_LEDGER),
        snapshot.read(RECORDED_SALES, schemas.RECORDED_SALES),
        snapshot.read(CANCELLED_SALES, schemas.CANCELLED_SALES),
    )


def read_audit_trail(snapshot: Snapshot) -> DataFrame:
    """Return the audit trail of all jobs, newest first, with the request kind of each change."""
    audit_trail = snapshot.read(AUDIT)
    kinds = prepare_for_skew_join(
        snapshot.read(LEDGER).filter(is_accepted()).select("seq", "kind").distinct()
    )
    leading_cols = ("audit_id", "seq", "leg", "kind")
    enriched = audit_trail.join(kinds, "seq").select(
        *leading_cols, *audit_trail.drop(*leading_cols).columns
    )
    return enriched.orderBy(desc("audit_id"))


def record_purchases(store: Store, requests: DataFrame) -> Posting:
    """Post only the purchases in a batch."""
    with store.publish() as draft:
        movements = to_direct_movements(
            _filter_unposted(draft, filter_by_kind(requests, PURCHASE)),
            DOCUMENT_COLUMNS,
        )
        ledger = replay_additions(draft.read("inventory"), movements, create_rows=True)
        return _post(draft, ledger, (_PURCHASES,))


def record_sales(store: Store, requests: DataFrame) -> Posting:
    """Post only the sales in a batch, rejecting those with insufficient warehouse stock."""
    with store.publish() as draft:
        movements = to_direct_movements(
            _filter_unposted(draft, filter_by_kind(requests, SALE)), DOCUMENT_COLUMNS
        )
        return _post(draft, replay_sales(draft.read("inventory"), movements), (_SALES,))


def transfer_stock(store: Store, requests: DataFrame) -> Posting:
    """Post only the transfers in a batch, rejecting those with insufficient stock at the origin."""
    with store.publish() as draft:
        movements = to_direct_movements(
            _filter_unposted(draft, filter_by_kind(requests, TRANSFER))
        )
        return _post(draft, replay(draft.read("inventory"), movements))


def record_and_cancel_sales(store: Store, requests: DataFrame) -> Posting:
    """Post the sales in a batch along with the cancellations that reference them by invoice."""
    with store.publish() as draft:
        unposted = _filter_unposted(draft, filter_by_kind(requests, SALE, CANCEL))
        ledger = cancellations.replay_sales_and_returns(
            draft.read("inventory"), unposted
        )
        return _post(draft, ledger, (_SALES,))


def cancel_sales(
    store: Store,
    requests: DataFrame,
    skip_cancelled: bool = False,
    cancel_recorded: bool = True,
) -> Posting:
    """Post only the cancellations in a batch, matching on sale_id.

    Every request restocks, even for an already cancelled sale, unless ``skip_cancelled`` is set.
    Without ``cancel_recorded``, only sales from the initial load can be cancelled.
    """
    with store.publish() as draft:
        cancels = _filter_unposted(draft, filter_by_kind(requests, CANCEL))
        if skip_cancelled:
            cancels = cancellations.get_earliest_cancellations(
                cancels, draft.read("sale_headers")
            )
        allowed = lit(True) if cancel_recorded else _is_initial_sale(draft)
        return _post_cancellations(draft, cancels, allowed)


def cancel_sales_by_invoice(store: Store, requests: DataFrame) -> DataFrame:
    """Post only the cancellations in a batch, by invoice number, restocking a sale at most once.

    Returns each new request's outcome, with the number of lines and units returned.
    """
    with store.publish() as draft:
        unposted = _filter_unposted(
            draft, filter_by_kind(requests, CANCEL), CANCELLATIONS
        )
        headers = draft.read("sale_headers")
        draft.append(
            CANCELLATIONS,
            cancellations.resolve_invoice_cancellations(unposted, headers),
        )
        outcomes = draft.last_written(CANCELLATIONS)
        draft.append(CANCELLATION_QUARANTINE, outcomes.filter(isnull("sale_id")))
        cancelled = outcomes.filter(col("outcome") == cancellations.CANCELLED_STATUS)
        result = _post_cancellations(draft, cancelled, allowed=lit(True))
    return_totals = cancellations.aggregate_returns(result.ledger, "seq")
    return outcomes.join(return_totals, "seq", "left").fillna(
        0, ["lines_returned", "units_returned"]
    )


def record_counts(store: Store, requests: DataFrame) -> DataFrame:
    """Post only the stock counts in a batch, recording each change in the audit trail as usual.

    Returns each inventory row's net change over the batch, which is also stored in ``count_audit``.
    """
    with store.publish() as draft:
        inventory_before = draft.read("inventory")
        counts = to_direct_movements(
            _filter_unposted(draft, filter_by_kind(requests, ADJUST))
        )
        _post(draft, replay_counts(inventory_before, counts))
        draft.append(
            COUNT_AUDIT,
            audit_inventory_changes(inventory_before, draft.last_written("inventory")),
        )
    return draft.last_written(COUNT_AUDIT)


def _filter_unposted(
    draft: Transaction, requests: DataFrame, table: str = LEDGER
) -> DataFrame:
    return (
        get_new_rows(requests, draft.read(table), "seq") if table in draft else requests
    )


def _build_movements(requests: DataFrame, returns: DataFrame) -> DataFrame:
    return to_direct_movements(requests, DOCUMENT_COLUMNS).unionByName(
        returns, allowMissingColumns=True
    )


def _is_initial_sale(draft: Transaction) -> Column:
    return col("sale_id") <= _get_id_watermarks(draft, _SALES)["given"]


def _post_with_invoices(
    draft: Transaction, requests: DataFrame, allowed: Column
) -> Posting:
    """Post a batch whose cancellations match on either an ``allowed`` id or an invoice number.

    Matches against stored sales are resolved up front. Matches against sales in the same batch are
    resolved during replay, since a rejected sale is never stored.
    """
    link_cols = schemas.CANCELLED_SALES.names
    cancels = _filter_unposted(
        draft, materialize(filter_by_kind(requests, CANCEL)), CANCELLED_SALES
    )
    is_invoice_cancel = isnull("sale_id") & isnotnull("invoice_no")
    by_id = cancels.filter(allowed).select(*link_cols)
    by_invoice = cancels.filter(is_invoice_cancel)
    invoice_matches = cancellations.match_sales_to_cancellations(
        by_invoice, by_id, draft.read("sale_headers")
    )
    cancel_targets = materialize(by_id.distinct().union(invoice_matches))
    cancelled_headers, returns = _reverse_sales(draft, cancel_targets)

    movements = cancellations.with_returns(
        _build_movements(requests, returns), by_invoice
    )
    replayed = materialize(
        cancellations.replay_with_returns(draft.read("inventory"), movements)
    )
    sales = _build_new_documents(
        draft, _SALES, conform_to_schema(replayed, schemas.STOCK_LEDGER)
    )
    batch_returns = materialize(_remap_return_ids(replayed, sales))
    ledger = replayed.filter("NOT is_return").unionByName(batch_returns.drop("sale_id"))

    unknown_sales = _unmatched_requests(
        returns, by_id.join(cancelled_headers, "sale_id", "left_anti")
    )
    matched = _unmatched_requests(unknown_sales, cancel_targets).unionByName(
        batch_returns.select(*link_cols)
    )
    remaining = _unmatched_requests(matched, cancels.select("seq", "ts").distinct())
    draft.append(
        CANCELLED_SALES, matched.unionByName(remaining, allowMissingColumns=True)
    )
    unmatched = draft.last_written(CANCELLED_SALES).filter(isnull("sale_id"))
    invoice_reason = when(is_invoice_cancel, "no standing sale of that invoice")
    reason = invoice_reason.otherwise(_unmatched_reason(allowed))
    noop_cancels = _as_noop_cancellations(
        cancels.join(unmatched, "seq", "left_semi"), reason
    )
    return _post(
        draft, ledger, (_PURCHASES, _SALES), noop_cancels, numbered={SALE: sales}
    )


def _unmatched_requests(matches: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requests with no row in ``matches``, which common invoice numbers can skew."""
    return requests.join(
        prepare_for_skew_join(matches.select("seq").distinct()), "seq", "left_anti"
    )


def _remap_return_ids(ledger: DataFrame, sales: DataFrame) -> DataFrame:
    """Attach the final sale and line ids to the returns of ``sales`` from the same batch."""
    id_mapping = sales.select(col("seq").alias("sale_seq"), "sale_id", "line_id")
    returns = ledger.filter("is_return").withColumnRenamed("line_id", "sale_seq")
    return returns.join(id_mapping, "sale_seq").drop("sale_seq")


def _reverse_sales(draft: Transaction, cancels: DataFrame) -> list[DataFrame]:
    """Mark the referenced sales cancelled. Returns their headers, and their lines as movements."""

    def mark_cancelled() -> DataFrame:
        cancelled = cancellations.get_cancelled_headers(
            draft.read("sale_headers"), cancels
        )
        draft.update("sale_headers", cancelled, ["sale_id"])
        return draft.last_written("sale_headers")

    find_lines = partial(returned_lines, cancels, draft.read("sale_details"))
    return run_in_parallel(draft.spark, [mark_cancelled, find_lines])


def _unmatched_reason(allowed: Column) -> Column:
    """Return the reason a cancellation by id matched no sale."""
    return first_matching_label(
        {
            "missing sale id": isnull("sale_id"),
            "not a sale that the books were opened with": ~allowed,
            "unknown sale": lit(True),
        }
    )


def _as_noop_cancellations(cancels: DataFrame, reason: Column) -> DataFrame:
    return cancels.distinct().withColumns(
        {"kind": lit(CANCEL), "verdict": lit(NO_SALE), "reason": reason}
    )


def _cancel(
    draft: Transaction, cancels: DataFrame, allowed: Column
) -> tuple[DataFrame, DataFrame]:
    """Cancel sales by id. Returns their lines as movements, and the no-op requests."""
    cancelled_headers, returns = _reverse_sales(draft, cancels.filter(allowed))
    unmatched = cancels.join(cancelled_headers, "sale_id", "left_anti").join(
        returns, "seq", "left_anti"
    )
    return returns, _as_noop_cancellations(unmatched, _unmatched_reason(allowed))


def _post_cancellations(
    draft: Transaction, cancels: DataFrame, allowed: Column
) -> Posting:
    returns, noop_cancels = _cancel(draft, cancels, allowed)
    ledger = replay_additions(draft.read("inventory"), returns, create_rows=False)
    return _post(draft, ledger, idle=noop_cancels)


def _post(
    draft: Transaction,
    ledger: DataFrame,
    document_specs: tuple[_DocumentSpec, ...] = (),
    idle: DataFrame | None = None,
    numbered: Mapping[str, DataFrame] | None = None,
) -> Posting:
    """Write the ledger first, so the replay runs only once, then write the derived tables.

    ``idle`` holds any no-op cancellations to quarantine. ``numbered`` holds any new documents that
    already have ids assigned, keyed by kind.
    """
    write_ledger = partial(
        draft.append, LEDGER, conform_to_schema(ledger, schemas.STOCK_LEDGER)
    )
    watermark_tasks = [
        partial(_get_id_watermarks, draft, document) for document in document_specs
    ]
    run_in_parallel(draft.spark, [write_ledger, *watermark_tasks])
    posted = draft.last_written(LEDGER)
    documents_by_kind = dict(numbered or {})

    def update_inventory() -> None:
        draft.update(
            "inventory",
            get_changed_inventory(draft.read("inventory"), posted),
            STOCK_KEY,
        )

    def append_audit() -> None:
        draft.append(AUDIT, build_audit_trail(posted, above=draft.row_count(AUDIT)))

    def quarantine_rejected() -> None:
        rejected = get_rejected_movements(posted).withColumn(
            "sale_id", lit(None).cast("long")
        )
        if idle is not None:
            rejected = rejected.union(
                conform_to_schema(
                    _filter_unposted(draft, idle, QUARANTINE), rejected.schema
                )
            )
        draft.append(QUARANTINE, rejected)

    def append_documents(document: _DocumentSpec) -> None:
        if document.kind not in documents_by_kind:
            documents_by_kind[document.kind] = _build_new_documents(
                draft, document, posted
            )
        new_documents = documents_by_kind[document.kind]
        table_schemas = {
            name: draft.schema(name) for name in (document.headers, document.lines)
        }
        if document is _SALES:
            table_schemas[RECORDED_SALES] = schemas.RECORDED_SALES
        draft.write(
            append={
                name: conform_to_schema(new_documents, schema)
                for name, schema in table_schemas.items()
            }
        )

    document_tasks = [
        partial(append_documents, document) for document in document_specs
    ]
    run_in_parallel(
        draft.spark,
        [update_inventory, append_audit, quarantine_rejected, *document_tasks],
    )
    return Posting(posted, documents_by_kind, draft.last_written(QUARANTINE))


def _get_id_watermarks(draft: Transaction, document: _DocumentSpec) -> dict[str, int]:
    """Return the highest header and line ids used, and the highest initial header id (``given``).

    The watermarks are computed once and then persisted in the store's metadata. Ids referenced only
    by orphan lines count as used; otherwise a new header would inherit those lines.
    """
    metadata_key = f"{document.headers}_ids"
    if metadata_key not in draft.notes:
        headers = draft.read(document.headers)
        lines = draft.read(document.lines)
        ids = lines.select(document.key, "line_id").unionByName(
            headers.select(document.key), allowMissingColumns=True
        )
        max_header_id, max_line_id = get_max_keys(ids)
        draft.notes[metadata_key] = {
            "given": max_header_id,
            "header": max_header_id,
            "line": max_line_id,
        }
    return draft.notes[metadata_key]


def _build_new_documents(
    draft: Transaction, document: _DocumentSpec, ledger: DataFrame
) -> DataFrame:
    """Assign ids to the accepted requests of one kind and add their header and line columns."""
    watermarks = _get_id_watermarks(draft, document)
    accepted = filter_by_kind(ledger, document.kind).filter(is_accepted())
    numbered, num_allocated = allocate_keys(accepted, "number", ["seq"])
    keyed = _with_ids(numbered, document, watermarks)
    watermarks.update(
        header=watermarks["header"] + num_allocated,
        line=watermarks["line"] + num_allocated,
    )
    return document.describe(keyed)


def _with_ids(
    numbered: DataFrame, document: _DocumentSpec, watermarks: dict[str, int]
) -> DataFrame:
    """Derive header and line ids by adding each row's ``number`` in the batch to the watermarks."""
    number = col("number")
    id_cols = {
        document.key: number + watermarks["header"],
        "line_id": number + watermarks["line"],
    }
    return numbered.withColumns(id_cols).drop("number")
