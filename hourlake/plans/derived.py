"""Rebuild downstream tables after rows in a raw table are replaced or deleted."""

from functools import partial

from hourlake.plans import dimensions, incremental, maintenance, payload_tables, running
from hourlake.plans.changes import ChangeFeed
from hourlake.plans.marts import build_marts
from hourlake.plans.staging import stage
from hourlake.session import run_concurrently, make_unique_name
from hourlake.sources.raw import RawTable
from hourlake.sources.tables import cache_file_listing
from hourlake.sources.warehouse import MARTS, STAGING, Warehouse


def refresh_derived(warehouse: Warehouse, table: RawTable) -> None:
    """Rebuild the marts and every other existing warehouse table that contains logins or events.

    This includes the payload tables, the actor dimension, the deduplicated events, and the state of the running marts
    and running type summary. Afterwards, none of their files contain rows deleted from the raw table. They cover all
    of its rows, so a batch that is already in the raw table must not be applied to them again.
    """
    with table.exclusively():
        ChangeFeed(table).forget()
        events = stage(table.read(), "source_date")
        cache_file_listing(table.read())
        optional_steps = {
            (STAGING, payload_tables.TABLES[0].name): partial(
                _replace_payload_tables, warehouse, table.name
            ),
            (MARTS, dimensions.ACTORS): partial(
                dimensions.rebuild_actor_dimension, warehouse, events
            ),
            (STAGING, maintenance.UNIQUE_EVENTS): partial(
                maintenance.deduplicate_events, warehouse, events
            ),
            (MARTS, incremental.RUNNING_TYPES): partial(
                incremental.apply_to_type_summary,
                warehouse,
                events,
                make_unique_name("rebuild"),
                afresh=True,
            ),
        }
        steps = [
            step for target, step in optional_steps.items() if warehouse.holds(*target)
        ]
        run_concurrently(warehouse.spark, steps, threads=len(optional_steps))
        if running.has_state(warehouse):
            running.catch_up(warehouse, table)
        else:
            build_marts(warehouse, table.name)


def _replace_payload_tables(warehouse: Warehouse, raw_table: str) -> None:
    payload_tables.publish_payload_tables(warehouse, raw_table)
    for table in payload_tables.TABLES:
        warehouse.snapshot(STAGING, table.name).forget_previous()
