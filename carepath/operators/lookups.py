"""Department lookups attached to encounter rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def attach_department_lookups(df: DataFrame, clinic_groups: DataFrame | None = None,
                              fqhc_sites: DataFrame | None = None) -> DataFrame:
    """Left-join site name, clinic group and service line by exact ``dept_id``.

    The lookups are hand-kept, one row per department, so the planner
    broadcasts them when their measured size is under the broadcast
    threshold; a repeated lookup row repeats the matching fact rows, as a
    plain left join does.
    """
    out = df
    if fqhc_sites is not None:
        out = out.join(fqhc_sites.select("dept_id", "site_name"), "dept_id", "left")
    if clinic_groups is not None:
        out = out.join(clinic_groups.select("dept_id", "clinic_group", "service_line"),
                       "dept_id", "left")
    return out
