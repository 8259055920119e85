"""Periodic maintenance: back up, finalize, reopen short receipts and recompute counters."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from closeout.jobs.backup import export_backup
from closeout.jobs.runner import run
from closeout.plans.finalization import PlaceholderRule
from closeout.plans.remediation import Remediation
from closeout.plans.repairs import CounterRepair
from closeout.sources.snapshot import Snapshot
from closeout.sources.store import Store

PROGRESS_KEY = "maintenance_progress"


@dataclass(frozen=True)
class MaintenanceCycle:
    """The backup path and the snapshots at the start ('input') and after each stage."""

    backup: str
    stages: dict[str, Snapshot]


def run_maintenance(store: Store, use_inventory_log: bool = False) -> MaintenanceCycle:
    """Run one maintenance cycle unattended, or resume an interrupted one.

    Each stage is verified, published and then checkpointed before the next begins. Stages are
    idempotent: one interrupted between publishing and checkpointing reruns as a no-op.
    """
    stages = {
        "finalize": PlaceholderRule(),
        "remediate": Remediation(use_inventory_log=use_inventory_log),
        "recount": CounterRepair(),
    }
    snapshot = store.current()
    progress = snapshot.properties.get(PROGRESS_KEY)
    if progress is None or stages.keys() <= progress["versions"].keys():
        progress = _save_progress(
            store,
            export_backup(snapshot, f"{store.root}/backups"),
            {"input": snapshot.version},
        )
    for stage, change in stages.items():
        if stage not in progress["versions"]:
            version = run(store, change).after.version
            progress = _save_progress(
                store, progress["backup"], {**progress["versions"], stage: version}
            )
    return MaintenanceCycle(
        progress["backup"],
        {
            stage: store.version(stage_version)
            for stage, stage_version in progress["versions"].items()
        },
    )


def _save_progress(
    store: Store, backup_path: str, versions: dict[str, int]
) -> dict[str, Any]:
    progress = {"backup": backup_path, "versions": versions}
    store.draft("maintenance-progress").publish(**{PROGRESS_KEY: progress})
    return progress
