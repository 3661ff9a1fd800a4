"""Fault injection that simulates a node failure at a chosen table write."""

from __future__ import annotations

from contextlib import contextmanager
from unittest.mock import patch

from lapwright.sources.namespace import Namespace


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_at(target: str, moment: str):
    """Raise `Stopped` when the table `target` is written.

    `moment` is "before" or "after" the write, or "midway" for a partial write of at most one row.
    """

    def inject_fault(write_fn):
        def wrapper(namespace, table, df, *args):
            if table != target:
                return write_fn(namespace, table, df, *args)
            if moment != "before":
                write_fn(
                    namespace, table, df.limit(1) if moment == "midway" else df, *args
                )
            raise Stopped(f"stopped {moment} writing {table}")

        return wrapper

    with (
        patch.object(Namespace, "replace", inject_fault(Namespace.replace)),
        patch.object(
            Namespace, "replace_partitions", inject_fault(Namespace.replace_partitions)
        ),
    ):
        yield
