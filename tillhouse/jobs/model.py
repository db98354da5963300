"""Build and incrementally update the persisted item neighbor model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cascade import apply_cascade_deletes
from tillhouse.operators.grouping import (
    semi_join,
    prepare_for_skew_join,
    find_new_rows,
    with_match_flag,
)
from tillhouse.operators.neighbors import (
    DEFAULT_TOP_N,
    item_neighbors,
    update_neighbors,
)
from tillhouse.operators.purchases import CUSTOMER_ITEM_KEY, get_stored_ownership
from tillhouse.operators.requests import get_bucket_limit
from tillhouse.schema import DETAILS, INVOICE, Tables
from tillhouse.session import materialize, scratch_scope
from tillhouse.sources.warehouse import Warehouse, new_load_id

NEIGHBORS = "item_neighbors"
EXTENDED_NEIGHBORS = "longer_neighbor_lists"
OWNERSHIP = "ownership"


class NeighborModel:
    """Manages the ``item_neighbors`` table and the ``ownership`` table it is built from."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def exists(self) -> bool:
        return self.warehouse.has(NEIGHBORS) and "depth" in self.warehouse.properties(
            NEIGHBORS
        )

    def depth(self) -> int:
        """Return the number of neighbors per item that the model was built with."""
        return int(self.warehouse.properties(NEIGHBORS)["depth"])

    def neighbors(self) -> DataFrame:
        return self.warehouse.read(NEIGHBORS)

    def ownership(self) -> DataFrame:
        return self.warehouse.read(OWNERSHIP)

    def lists_of(self, items: DataFrame, depth: int) -> DataFrame:
        """Return neighbor lists covering ``depth`` for at least each ``stock_code`` in ``items``.

        Lists beyond the saved depth are computed on demand and cached in a separate table until
        the model changes.
        """
        if depth <= self.depth():
            return self.neighbors()
        depth = get_bucket_limit(depth)
        cached = self.warehouse.read(EXTENDED_NEIGHBORS).filter(F.col("depth") >= depth)
        missing_items = (
            items.select("stock_code")
            .distinct()
            .join(cached, "stock_code", "left_anti")
        )
        if not (missing_items := materialize(missing_items, "lacking-lists")).isEmpty():
            neighbors = item_neighbors(self.ownership(), depth, only=missing_items)
            neighbors = missing_items.join(neighbors, "stock_code", "left").withColumn(
                "depth", F.lit(depth)
            )
            self.warehouse.append({EXTENDED_NEIGHBORS: neighbors}, new_load_id())
        cached = self.warehouse.read(EXTENDED_NEIGHBORS).filter(F.col("depth") >= depth)
        return cached.drop("depth").filter(F.col("rank") <= depth).distinct()

    @scratch_scope()
    def build(self, ownership: DataFrame, depth: int = DEFAULT_TOP_N) -> DataFrame:
        """Build the model from ``ownership``, overwrite any saved one, and return its neighbors."""
        if self.warehouse.has(OWNERSHIP):
            ownership = materialize(ownership, "ownership")
            stale_pairs = self.ownership().join(
                ownership, list(CUSTOMER_ITEM_KEY), "left_anti"
            )
            self.warehouse.delete({OWNERSHIP: materialize(stale_pairs, "gone")})
            ownership = find_new_rows(ownership, self.ownership(), CUSTOMER_ITEM_KEY)
        self.warehouse.append({OWNERSHIP: ownership}, new_load_id())
        neighbors = self._publish(item_neighbors(self.ownership(), depth))
        self.warehouse.set_properties(NEIGHBORS, {"depth": str(depth)})
        return neighbors

    @scratch_scope()
    def add_purchases(self, ownership: DataFrame) -> DataFrame:
        """Incrementally update the model with new customer-item pairs and return its neighbors.

        Only potentially affected lists are recomputed, and the result matches a full rebuild. The
        pairs are written last, so retrying an interrupted run reprocesses them and repeating a
        completed run is a no-op.
        """
        if not self.exists():
            return self.build(ownership)
        new_pairs = materialize(
            find_new_rows(ownership, self.ownership(), CUSTOMER_ITEM_KEY), "added"
        )
        if not new_pairs.isEmpty():
            all_pairs = self.ownership().unionByName(new_pairs)
            self._publish(
                update_neighbors(self.neighbors(), all_pairs, new_pairs, self.depth())
            )
            self.warehouse.append({OWNERSHIP: new_pairs}, new_load_id())
        return self.neighbors()

    @scratch_scope()
    def forget(self, tables: Tables, delete_requests: DataFrame) -> DataFrame:
        """Apply delete requests to the model's purchases and return the neighbors.

        Removes all purchases of a requested customer or product, plus those found only on deleted
        invoices in ``tables``, the pre-deletion snapshot. Other purchases are retained, whether or
        not they are in ``tables``. Removing an owner increases an item's similarity to all its
        other co-purchased items, so any removal triggers a full rebuild of the neighbor lists.
        """
        delete_keys = [
            delete_requests.select(key).dropna().distinct() for key in CUSTOMER_ITEM_KEY
        ]
        ownership = self.warehouse.read_with_loads(OWNERSHIP).withColumn(
            "gone", F.lit(False)
        )
        # Join on customers last so that rows are written in customer order and compress well.
        for keys in (
            _find_pairs_only_on_deleted_invoices(tables, delete_requests),
            *reversed(delete_keys),
        ):
            ownership = with_match_flag(
                ownership, prepare_for_skew_join(keys), keys.columns, "named"
            )
            ownership = ownership.withColumn(
                "gone", F.col("gone") | F.col("named")
            ).drop("named")
        ownership = materialize(ownership, "ownership")
        if not ownership.filter("gone").isEmpty():
            self._publish(
                item_neighbors(
                    ownership.filter(~F.col("gone")).select(*CUSTOMER_ITEM_KEY),
                    self.depth(),
                )
            )
            self.warehouse.delete_flagged(OWNERSHIP, ownership, "gone")
        return self.neighbors()

    def _publish(self, neighbors: DataFrame) -> DataFrame:
        self.warehouse.declare(
            EXTENDED_NEIGHBORS, f"{neighbors.schema.toNullable().toDDL()}, depth INT"
        )
        if self.warehouse.last_load_no(EXTENDED_NEIGHBORS):
            depths = self.warehouse.read(EXTENDED_NEIGHBORS).select("depth").distinct()
            self.warehouse.delete({EXTENDED_NEIGHBORS: depths})
        return self.warehouse.replace(NEIGHBORS, neighbors)


def _find_pairs_only_on_deleted_invoices(
    tables: Tables, delete_requests: DataFrame
) -> DataFrame:
    """Return customer-item pairs found only on deleted invoices, searching just their customers."""
    deleted_invoices = semi_join(tables[INVOICE], delete_requests, ["invoice_no"])
    customer_invoices = materialize(
        semi_join(tables[INVOICE], deleted_invoices, ["customer_id"]), "their-invoices"
    )
    details = materialize(
        semi_join(tables[DETAILS], customer_invoices, ["invoice_no"]), "their-details"
    )
    remaining = apply_cascade_deletes(
        {INVOICE: customer_invoices, DETAILS: details}, delete_requests
    )
    deleted_invoices = semi_join(customer_invoices, delete_requests, ["invoice_no"])
    candidate_pairs = get_stored_ownership(
        prepare_for_skew_join(deleted_invoices), details
    )
    return find_new_rows(
        candidate_pairs,
        get_stored_ownership(
            prepare_for_skew_join(remaining[INVOICE]), remaining[DETAILS]
        ),
        CUSTOMER_ITEM_KEY,
    )
