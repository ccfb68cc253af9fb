"""A live board of each manager's camp count against quota."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from fieldtally.field_data import FieldData
from fieldtally.functions.measures import MEASURES, sums
from fieldtally.functions.roles import MANAGER_ROLES, has_role
from fieldtally.operators import increments
from fieldtally.operators.activity import counted_tests
from fieldtally.operators.grouping import apply_per_tenant
from fieldtally.operators.hierarchy import MANAGER, repair_links
from fieldtally.operators.joins import skew_safe_join, union_by_name
from fieldtally.operators.metrics import merge_visits
from fieldtally.operators.rollups import rollup_from_reps, with_execution_percent
from fieldtally.policy import PER_REP
from fieldtally.schemas import EMPLOYEE, PATH, count_columns, text_columns
from fieldtally.sinks.tables import KeyedTable, StoredTable
from fieldtally.streaming.queries import TableUpdater
from fieldtally.workspace import materialize

_BOARD_SCHEMA = {
    **text_columns(*EMPLOYEE, "name", "designation"),
    **count_columns(*MEASURES, "execution_percent"),
}


class ManagerBoard(TableUpdater):
    """Maintains the board for the period of ``data``, using a hierarchy snapshot taken on first start.

    Each batch computes the delta in its reps' camp counts and updates only the managers above them.
    A delta can be negative when new rows cause two bookings to merge.
    """

    def __init__(self, data: FieldData, root: str, quota: int = PER_REP.quota):
        spark = data.inputs.spark
        self.data = data
        self.root = root
        self.quota = quota
        self._reps = StoredTable(spark, f"{root}/reps", text_columns(*EMPLOYEE, *PATH))
        self._increments = StoredTable(
            spark,
            f"{root}/increments",
            increments.INCREMENT_SCHEMA,
            cluster_by=EMPLOYEE,
            combine=increments.add_up_visits,
        )
        self._board = KeyedTable(
            spark, f"{root}/board", _BOARD_SCHEMA, (*MANAGER, "emp_id")
        )

    def start(self, tests: DataFrame, interval: str | None = None) -> StreamingQuery:
        if not self._board.exists():
            self._set_up()
        eligible_tests = counted_tests(
            tests, self.data.registered_tenants, self.data.period
        )
        return self._start(increments.distinct_observations(eligible_tests), interval)

    def read(self) -> DataFrame:
        return self._board.read()

    def _set_up(self) -> None:
        rollup = partial(rollup_from_reps, quota=self.quota)
        nodes = materialize(apply_per_tenant(self.data.org_chart, repair_links, rollup))
        self._reps.replace(nodes.filter(has_role("mr")))
        self._board.replace(
            with_execution_percent(nodes.filter(has_role(*MANAGER_ROLES)))
        )

    def _has_begun(self, load_id: str) -> bool:
        return self._increments.has_load(load_id)

    def _take_in(self, load_id: str, batch_df: DataFrame) -> None:
        self._increments.append(increments.count_observations(batch_df), load_id)

    def _follow_up(self, load_id: str) -> None:
        manager_columns = [col(f"{role}_name").alias(role) for role in MANAGER_ROLES]
        team_deltas = (
            self._camp_moves(load_id)
            .join(self._reps.read(), list(EMPLOYEE))
            .unpivot(["tenant_id", "move"], manager_columns, "designation", "name")
            .groupBy(*MANAGER)
            .agg(*sums("move"))
        )
        affected_df = skew_safe_join(
            self._board.read(), team_deltas.filter("move != 0"), MANAGER, "inner"
        )
        updated_df = affected_df.withColumn("total_camps", expr("total_camps + move"))
        self._board.merge(with_execution_percent(updated_df), load=load_id)

    def _camp_moves(self, load_id: str) -> DataFrame:
        """Return each affected employee's camp count after the load minus the count before it."""
        new_increments = self._increments.read_load(load_id)
        after_df = self._increments.read(new_increments)
        before_df = increments.revert_load(after_df, new_increments)

        def get_signed_counts(df: DataFrame, sign: str) -> DataFrame:
            merged_visits = merge_visits(increments.add_up_visits(df))
            return merged_visits.selectExpr(*EMPLOYEE, f"{sign}doc_total_camps AS move")

        signed_counts = union_by_name(
            get_signed_counts(after_df, "+"), get_signed_counts(before_df, "-")
        )
        return signed_counts.groupBy(*EMPLOYEE).agg(*sums("move"))
