"""Fault injection helpers that simulate a process crash at a chosen point in a job."""

from __future__ import annotations

from itertools import count


class Crash(Exception):
    """A simulated failure injected by a test."""


def crash_on_call(
    monkeypatch, target, name: str, call_number: int, after: bool = False
) -> None:
    """Make the given call to ``target.name`` fail before or after it runs. Others run normally."""
    original = getattr(target, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Crash(f"call {call_number} of {name}")

    monkeypatch.setattr(target, name, wrapper)
