"""Monthly pipeline that builds all map exports from the XML dumps.

Each stage reads the output of upstream stages and writes a completion marker. Markers are keyed by
a hash of the parsed file list, so a newly arrived file invalidates them.
"""

import hashlib
import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from placekin.files import Folder
from placekin.functions.codes import require_packable
from placekin.operators.history import compute_marginals
from placekin.operators.neighbors import build_variant_lists
from placekin.operators.packing import encode, pivot_packed_cells
from placekin.operators.staging import run_concurrently, stage
from placekin.operators.tiles import MatrixShape
from placekin.operators.weighting import (
    page_vectors,
    with_weights,
    with_document_frequency,
)
from placekin.params import DEFAULTS, FAR, NEAR, Params
from placekin.plans import densify, ingest, publish, release
from placekin.plans.snapshot import Snapshot
from placekin.plans.stored import FINISHED_MARKER_DIR
from placekin.plans.titles import store_prefix_completions, store_title_index
from placekin.sinks.parsed_dump import ParsedDump
from placekin.sinks.versions import Output
from placekin.sources.dumps import (
    ARTICLES,
    HISTORY,
    HISTORY_SHARDS,
    read_dump,
    snapshot_name,
)

log = logging.getLogger(__name__)

PARAMS_MARKER = "_params"


def monthly_rebuild(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    day: date = ingest.DEFAULT_DAY,
    params: Params = DEFAULTS,
    min_shards: int = 0,
) -> DataFrame:
    """Rebuild the snapshot for the month of `day` and return the decoded near and far lists.

    A failed stage aborts the run. Rerunning with the same output skips completed stages, unless
    dump files have since been added or changed. Missing history shards log a warning, or abort
    the run before parsing if fewer than `min_shards` are available.
    """
    month = Output(spark, output) / snapshot_name(day)
    markers = Folder(spark, month.path)
    _require_same_params(markers, params)
    history, articles = parse_dumps(folder, month, day, min_shards)
    input_signature = repr(
        [sorted(dump.done().items()) for dump in (history, articles)]
    )
    run = partial(
        _run_stage, markers, hashlib.sha256(input_signature.encode()).hexdigest()
    )
    run("select", lambda: ingest.store_geotagged(history, articles, month))
    run(
        "number",
        lambda: densify.store_dense_tables(Snapshot.of_rebuild(month).matrix(), month),
    )
    run_concurrently(
        spark,
        lambda: run("titles", lambda: publish_titles(month)),
        lambda: run("compare", lambda: store_neighbor_lists(month, params)),
    )
    run("publish", lambda: publish_lists(month, params))
    return publish.decode_exports(month, params).select(
        "variant",
        "page",
        "rank",
        "neighbor",
        "code",
        "packed",
        "title",
        "neighbor_title",
    )


def parse_dumps(
    folder: str, month: Output, day: date, min_shards: int
) -> list[ParsedDump]:
    """Validate the history shard count, then incrementally parse the history and article dumps."""
    snapshot = snapshot_name(day)
    dump = read_dump(month.spark, folder, HISTORY)
    history = ParsedDump(month / HISTORY.table, HISTORY, snapshot)
    shard_count = len(HISTORY.units(dump.files, snapshot) | history.done())
    message = (
        f"snapshot {snapshot} has {shard_count} of {HISTORY_SHARDS} history shards"
    )
    if shard_count < min_shards:
        raise FileNotFoundError(message)
    if shard_count < HISTORY_SHARDS:
        log.warning(message)
    parse_articles = partial(ingest.ingest, folder, month, ARTICLES, day)
    _, articles = run_concurrently(
        month.spark, partial(history.ingest, dump), parse_articles
    )
    return [history, articles]


def publish_titles(month: Output) -> None:
    """Store the title index and the prefix completions, and export the page file."""
    pages = (month / "pages").read_table()
    run_concurrently(
        month.spark,
        lambda: store_title_index(pages, month),
        lambda: store_prefix_completions(pages, month),
        lambda: publish.export_pages(pages, month),
    )


def store_neighbor_lists(month: Output, params: Params) -> None:
    """Compute and store the near and far lists with their exact scores."""
    edit_counts = (
        (month / "edit_counts").read_table().withColumnRenamed("user_id", "user_key")
    )
    shape = MatrixShape.measure(compute_marginals(edit_counts, "page", "users"))
    require_packable(shape.pages)
    weights = with_weights(stage(with_document_frequency(edit_counts)), params)
    vectors = page_vectors(weights, (month / "pages").read_table(), "page", shape)
    (month / "lists").write_table(build_variant_lists(vectors, [NEAR, FAR], params))


def publish_lists(month: Output, params: Params) -> None:
    """Publish the wide and packed tables and all list exports, then write the manifest."""
    codes = encode((month / "lists").read_table(), params)
    page_count = (month / "pages").read_table().count()
    wide = stage(pivot_packed_cells(codes, [NEAR, FAR], page_count, params))
    run_concurrently(
        month.spark,
        lambda: publish.store_wide(wide, month, params),
        lambda: publish.export_packed(wide, NEAR, month, params),
        lambda: publish.export_packed(wide, FAR, month, params),
        lambda: publish.export_ranks(wide, month, params),
    )
    release.write_manifest(month, page_count, params)


def _require_same_params(month: Folder, params: Params) -> None:
    """Reject a restart with different params, as skipped stages would still reflect the old ones."""
    serialized = ",".join(
        f"{name}={float(value)}" for name, value in vars(params).items()
    )
    marker = f"{PARAMS_MARKER}/{serialized}"
    existing = month.find(f"{PARAMS_MARKER}/*")
    if not existing:
        month.touch(marker)
    elif existing != [marker]:
        raise ValueError(
            f"{month.path} was started with {existing[0]}; choose another output"
        )


def _run_stage(
    month: Folder, inputs: str, name: str, work: Callable[[], object]
) -> None:
    if month.find(f"{FINISHED_MARKER_DIR}/{name}/{inputs}"):
        log.info("stage %s is already finished", name)
        return
    log.info("stage %s", name)
    work()
    month.touch(f"{FINISHED_MARKER_DIR}/{name}/{inputs}")
