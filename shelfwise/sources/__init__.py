"""Sources and sinks: declared-schema table loading, plan CSV export and re-import."""

from shelfwise.sources.tables import PlanningTables, load_table, load_planning_tables

__all__ = ["PlanningTables", "load_table", "load_planning_tables"]
