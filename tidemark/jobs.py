"""Every job by name, for the command line and for callers choosing jobs at run time.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import (
    accountmart, feed, groups, jobstate, keyhistory, lookup, nightly, paykeys, reconcile, reload, slipmarts, slips, targets,
)
from tidemark.streaming import slips as slip_streams, sync as sync_streams, windows

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # change feed: versions, tombstones, batches
    "latest_apply_deletes": feed.latest_apply_deletes,
    "latest_ignore_deletes": feed.latest_ignore_deletes,
    "rank_versions": feed.rank_versions,
    "tombstones": feed.tombstones,
    "live_changes": feed.live_changes,
    "pending_changes": feed.pending_changes,
    "touched_partitions": feed.touched_partitions,
    "feed_batch_scan": feed.feed_batch_scan,
    "feed_dedup": feed.feed_dedup,
    "batch_audit": feed.batch_audit,
    "moving_keys": feed.moving_keys,
    "misplaced_tombstones": feed.misplaced_tombstones,
    "orphan_tombstones": feed.orphan_tombstones,
    "hot_keys": feed.hot_keys,
    "approx_distinct_keys_per_batch": feed.approx_distinct_keys_per_batch,
    "feed_validation": feed.feed_validation,
    # slip-status target
    "sync_apply_deletes": targets.sync_apply_deletes,
    "sync_ignore_deletes": targets.sync_ignore_deletes,
    "sync_as_written": targets.sync_as_written,
    "sync_as_written_ignore_deletes": targets.sync_as_written_ignore_deletes,
    "sync_table_scope": targets.sync_table_scope,
    "sync_valid_changes": targets.sync_valid_changes,
    "sync_resumable": targets.sync_resumable,
    "sync_batch_commits": nightly.sync_batch_commits,
    "nightly_sync": nightly.nightly_sync,
    "delete_policy_switch": reload.delete_policy_switch,
    "sync_restart": targets.sync_restart,
    "sync_progress": targets.sync_progress,
    "state_as_of": targets.state_as_of,
    "target_history": targets.target_history,
    "state_diff": targets.state_diff,
    "status_counts_current": targets.status_counts_current,
    "target_partitions": targets.target_partitions,
    "partition_drop": targets.partition_drop,
    "apply_deletes": targets.apply_deletes,
    "upsert_batch": targets.upsert_batch,
    "partition_replace": targets.partition_replace,
    "table_ensure": targets.table_ensure,
    "stale_moved_rows": targets.stale_moved_rows,
    "target_lookup": lookup.target_lookup,
    "target_reconciliation": reconcile.target_reconciliation,
    # account-to-group feed
    "sync_without_op": groups.sync_without_op,
    "group_current_members": groups.group_current_members,
    "group_feed_validation": groups.group_feed_validation,
    "account_group_load": groups.account_group_load,
    # job state
    "patch_job_state": jobstate.patch_job_state,
    "job_status_check": jobstate.job_status_check,
    # payment slips
    "slip_issue": slips.slip_issue,
    "issued_slips_current": slips.issued_slips_current,
    "daily_consolidation": slipmarts.daily_consolidation,
    "month_recompute": slipmarts.month_recompute,
    "account_month_mart": accountmart.account_month_mart,
    "split_packed_id": slips.split_packed_id,
    "slip_id_audit": slips.slip_id_audit,
    "qr_coverage_daily": slips.qr_coverage_daily,
    "unmatched_qr": slips.unmatched_qr,
    "slip_batch_impact": slips.slip_batch_impact,
    "issued_without_pending": slips.issued_without_pending,
    "branch_daily_totals": slips.branch_daily_totals,
    "approx_amount_quantiles": slips.approx_amount_quantiles,
    "approx_distinct_accounts_daily": slips.approx_distinct_accounts_daily,
    "slips_with_payment_key": slips.slips_with_payment_key,
    "slip_amount_changes": slips.slip_amount_changes,
    # payment keys
    "month_end_active": paykeys.month_end_active,
    "month_end_active_by_holder": paykeys.month_end_active_by_holder,
    "payment_keys_current": paykeys.payment_keys_current,
    "key_status_changes": paykeys.key_status_changes,
    "new_keys_monthly": paykeys.new_keys_monthly,
    "payment_key_moves": paykeys.payment_key_moves,
    "payment_key_history": keyhistory.payment_key_history,
    # streams
    "sync_stream": sync_streams.sync_stream,
    "group_sync_stream": sync_streams.group_sync_stream,
    "daily_consolidation_stream": slip_streams.daily_consolidation_stream,
    "slip_issue_stream": slip_streams.slip_issue_stream,
    "change_rate_windows": windows.change_rate_windows,
}
