"""Fault injection helpers for batch jobs and streaming queries."""

from contextvars import ContextVar
from itertools import count


class Stop(Exception):
    """Raised to simulate a job failing mid-run."""


def stop(*arguments):
    raise Stop


def inject_failure(monkeypatch, target, name, after=0):
    """Patch a function to raise ``Stop`` after ``after`` calls. Background runs are unaffected."""
    original = getattr(target, name)
    in_test_context = ContextVar("is_own", default=False)
    calls = count()
    in_test_context.set(True)

    def failing_wrapper(*arguments, **kwargs):
        if in_test_context.get() and next(calls) >= after:
            stop()
        return original(*arguments, **kwargs)

    monkeypatch.setattr(target, name, failing_wrapper)


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash after the last batch's writes."""
    commits_dir = output_dir / "_checkpoint/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
