"""Prompt the operator for confirmation before applying changes."""

from __future__ import annotations

from collections.abc import Callable

from closeout.jobs.run_record import ConfirmFn, RunRecord

PromptFn = Callable[[str], str]

# Limit each preview section to what fits on a screen. The run log contains the full preview.
MAX_PREVIEW_LINES = 40


def ask_confirmation(prompt_fn: PromptFn, message: str) -> bool:
    """Prompt the operator and return whether the answer is exactly YES."""
    return prompt_fn(f"{message} Type YES to go on: ") == "YES"


def show_preview(record: RunRecord, print_fn: Callable[[str], object]) -> None:
    """Show what a run would change and what it would skip."""
    for section in record.change.preview_sections(record.plan, record.before):
        for index, (message,) in enumerate(section.take(MAX_PREVIEW_LINES + 1)):
            print_fn(
                message
                if index < MAX_PREVIEW_LINES
                else f"  ... and more in {record.log.path}"
            )


def confirm_with_preview(
    prompt_fn: PromptFn, print_fn: Callable[[str], object]
) -> ConfirmFn:
    """Return a callback that shows a run's preview and then prompts for confirmation."""

    def confirm(record: RunRecord) -> bool:
        show_preview(record, print_fn)
        return ask_confirmation(
            prompt_fn, f"This will {record.change.verb} {record.processed} items."
        )

    return confirm
