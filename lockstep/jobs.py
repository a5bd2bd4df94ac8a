"""Registry of the jobs that can be run from the command line, keyed by name."""

from lockstep.deploy.checkout import deploy_checkout
from lockstep.deploy.directory import deploy_directory
from lockstep.deploy.from_config import deploy_from_config
from lockstep.deploy.promote import promote_test_to_prod
from lockstep.deploy.publish import publish_to_service
from lockstep.deploy.releases import release_outcomes
from lockstep.deploy.repository import deploy_repository
from lockstep.deploy.resume import deploy_resume
from lockstep.deploy.rollback import deploy_rollback
from lockstep.deploy.run_queue import deploy_run_queue
from lockstep.deploy.tables import table_sync
from lockstep.deploy.workspaces import (
    deploy,
    deploy_all_environments,
    deploy_environment,
)
from lockstep.history.audit import change_feed_audit
from lockstep.history.branches import branch_preview
from lockstep.history.churn import approx_item_churn
from lockstep.history.compaction import compact_change_log
from lockstep.history.drift import workspace_drift
from lockstep.history.versions import item_version_history, reverted_changes
from lockstep.plans.actions import key_violations, orphans, run_responses, sync_plan
from lockstep.plans.checksums import approx_plan_size, sync_checksums
from lockstep.plans.config_changes import config_diff, config_history
from lockstep.plans.deletions import deletion_guard
from lockstep.plans.dependencies import (
    change_impact,
    publish_waves,
    safe_unpublish,
    unmet_dependencies,
)
from lockstep.plans.file_diffs import file_diff
from lockstep.plans.incremental import incremental_plan
from lockstep.plans.line_diffs import definition_diff
from lockstep.plans.renames import rename_candidates
from lockstep.plans.scope import scope_coverage, scope_filter, unmanaged_items
from lockstep.plans.settings import resolve_targets, settings_check
from lockstep.runs.calls import approx_latency_quantiles, retry_queue, verify_deployment
from lockstep.runs.causes import failure_causes, tool_version_report
from lockstep.runs.logs import run_log_ingest
from lockstep.runs.needless import needless_runs
from lockstep.runs.overlaps import agent_load, overlapping_runs
from lockstep.runs.reports import daily_run_report, outage_spells, push_lead_time
from lockstep.runs.responses import response_ingest
from lockstep.runs.risk import run_failure_risk, score_with_stored_model
from lockstep.sources.checkout import checkout_items
from lockstep.sources.checkout_problems import checkout_check
from lockstep.sources.configs import config_load
from lockstep.sources.directory import scan_files
from lockstep.sources.snapshot import snapshot_fingerprint
from lockstep.streaming.bursts import stream_push_batches
from lockstep.streaming.continuous import deploy_on_push
from lockstep.streaming.health import stream_response_errors
from lockstep.streaming.latest import stream_latest_change
from lockstep.streaming.trigger import trigger_runs
from lockstep.streaming.unserved import stream_unserved_pushes

JOBS = {
    job.__name__: job
    for job in (
        # Deployment
        deploy,
        deploy_environment,
        deploy_all_environments,
        deploy_checkout,
        deploy_from_config,
        deploy_repository,
        deploy_directory,
        deploy_run_queue,
        promote_test_to_prod,
        deploy_rollback,
        release_outcomes,
        deploy_resume,
        publish_to_service,
        table_sync,
        # Source ingestion
        snapshot_fingerprint,
        scan_files,
        checkout_items,
        checkout_check,
        config_load,
        # Validation and planning
        settings_check,
        config_diff,
        config_history,
        resolve_targets,
        scope_filter,
        scope_coverage,
        unmanaged_items,
        key_violations,
        sync_plan,
        orphans,
        run_responses,
        incremental_plan,
        definition_diff,
        file_diff,
        rename_candidates,
        publish_waves,
        change_impact,
        safe_unpublish,
        unmet_dependencies,
        deletion_guard,
        sync_checksums,
        approx_plan_size,
        # Change log
        compact_change_log,
        item_version_history,
        reverted_changes,
        change_feed_audit,
        workspace_drift,
        branch_preview,
        approx_item_churn,
        # Run history
        run_log_ingest,
        response_ingest,
        verify_deployment,
        retry_queue,
        daily_run_report,
        push_lead_time,
        outage_spells,
        overlapping_runs,
        needless_runs,
        agent_load,
        failure_causes,
        tool_version_report,
        approx_latency_quantiles,
        run_failure_risk,
        score_with_stored_model,
        # Streaming
        trigger_runs,
        deploy_on_push,
        stream_latest_change,
        stream_push_batches,
        stream_unserved_pushes,
        stream_response_errors,
    )
}
