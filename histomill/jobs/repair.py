"""Find bags with missing, truncated or modified files and invalidate them so they are rebuilt.

Only the manifest determines which slides are processed. Without this job, the slides of a deleted
file would never be reprocessed, and models would be trained on their incomplete bags.
"""

import logging

from pyspark.sql import DataFrame

from histomill.functions.sql import named_columns
from histomill.jobs.maintain import copy_bags
from histomill.operators.joins import Lookup
from histomill.operators.vectors import BAG_KEY
from histomill.sources.bag_store import BagStore
from histomill.workspace import materialise_with_metrics

log = logging.getLogger(__name__)

_STATE_EXPR = """
    CASE
        WHEN n_found = 0 THEN 'missing'
        WHEN n_found < n_tiles THEN 'incomplete'
        WHEN n_found > n_tiles OR checksum != found_checksum THEN 'altered'
        ELSE 'sound'
    END
"""
_VERIFICATION_COLUMNS = ("n_found", "found_checksum", "state")
_REPORT_COLUMNS = (*BAG_KEY, "n_tiles", "n_found", "state")


def verify_store(store: BagStore) -> DataFrame:
    """Read back every current bag and report its integrity ``state``, without modifying the store.

    ``n_tiles`` is the committed tile count and ``n_found`` the readable count. A bag is "sound",
    "missing", "incomplete", or "altered" if it has extra tiles or different values. Bags without
    a checksum are verified by size only. Vectors are read once and never shuffled.
    """
    return _verify_bags(store).select(*_REPORT_COLUMNS)


def repair_store(store: BagStore) -> DataFrame:
    """Invalidate damaged bags and return them with the same schema as `verify_store`.

    The next extraction or import rebuilds them. Intact bags that share a file with them move to a
    new write, after which those files are no longer read. All other files stay in use, and none
    is deleted. A repair interrupted at any point can be completed by rerunning it.
    """
    damaged, n_damaged = _find_damaged_bags(store)
    if n_damaged:
        # Transient storage errors also look like damage, so a bag must fail verification twice.
        damaged, n_damaged = _find_damaged_bags(
            store, damaged.drop(*_VERIFICATION_COLUMNS)
        )
    if n_damaged:
        n_moved = _move_colocated_bags(store, damaged)
        store.give_up(damaged)
        log.warning(
            "Gave up %d bags of %s, and moved %d", n_damaged, store.folder.path, n_moved
        )
    return damaged.select(*_REPORT_COLUMNS)


def _verify_bags(store: BagStore, bags: DataFrame | None = None) -> DataFrame:
    return store.recount(bags).select("*", *named_columns(state=_STATE_EXPR))


def _find_damaged_bags(
    store: BagStore, bags: DataFrame | None = None
) -> tuple[DataFrame, int]:
    damaged = _verify_bags(store, bags).where("state != 'sound'")
    damaged, counts = materialise_with_metrics(damaged, n_bags="count(*)")
    return damaged, counts["n_bags"]


def _move_colocated_bags(store: BagStore, damaged: DataFrame) -> int:
    colocated, counts = materialise_with_metrics(
        store.neighbours(damaged), n_bags="count(*)"
    )
    if not counts["n_bags"]:
        return 0
    join_keys = (*BAG_KEY, "write_id")
    lookup = Lookup.of(colocated.select(*join_keys), *join_keys)
    return copy_bags(
        lookup.attach(store.remains(colocated), "left_semi"), colocated, store
    )
