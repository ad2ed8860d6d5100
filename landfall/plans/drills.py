"""Fault injection for verifying job recovery on real data."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NoReturn

from landfall.storage.versioned import VersionedTable


class _SimulatedFailure(Exception):
    pass


@contextmanager
def interruption(leaving: VersionedTable) -> Iterator[Callable[..., NoReturn]]:
    """Yield a hook that aborts the calling job with a simulated failure.

    Raises ``RuntimeError`` if the job was not aborted or if the committed version of the
    ``leaving`` table changed.
    """

    def inject_failure(*_: object) -> NoReturn:
        raise _SimulatedFailure

    initial_commit = leaving.commit()
    try:
        yield inject_failure
    except _SimulatedFailure:
        if leaving.commit() != initial_commit:
            raise RuntimeError(f"the stopped job has changed {leaving.path}") from None
    else:
        raise RuntimeError("the job ran to its end without being stopped")
