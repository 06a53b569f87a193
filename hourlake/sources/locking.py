"""Lease-based locking that serializes table writes across threads and applications."""

import logging
import random
import threading
import time
from weakref import WeakValueDictionary

from py4j.protocol import Py4JJavaError

from hourlake.sources.storage import Folder, TempFile

log = logging.getLogger(__name__)

# The holder touches its claim file as a heartbeat, and is presumed dead if the lease expires without one.
RENEWAL_SECONDS = 10
LEASE_EXPIRY_SECONDS = 120

_LONGEST_PAUSE_SECONDS = 2
_HOLDER = "_HOLDER"


class LeaseLost(RuntimeError):
    """Raised when a stalled writer's lease expired and another writer acquired the lock. The job can be retried."""


class WriterLock:
    """A reentrant lock. Across applications it is a lease, so a crashed writer holds it only until it expires.

    A writer creates its own claim file in the lock directory and then lists the directory. If there is no other live
    claim, it holds the lock; otherwise it deletes its claim and retries. The file system only needs list-after-write
    consistency and a clock within one minute of the writers' clocks.

    Each new holder also records its claim in a shared file, so a stalled writer can detect that it has lost the lease.
    """

    _shared: WeakValueDictionary = WeakValueDictionary()
    _sharing = threading.Lock()

    def __init__(self, lock_dir: Folder):
        self._claims = lock_dir
        self._among_threads = threading.RLock()
        self._depth = 0

    @classmethod
    def at(cls, lock_dir: Folder) -> "WriterLock":
        """Return this application's shared lock instance for `lock_dir`."""
        with cls._sharing:
            return cls._shared.setdefault(lock_dir.uri, cls(lock_dir))

    def __enter__(self) -> None:
        self._among_threads.acquire()
        try:
            if not self._depth:
                self._claim, self._released = self._wait_for_turn(), threading.Event()
                self._renewing = threading.Thread(target=self._renew, daemon=True)
                self._renewing.start()
        except BaseException:
            self._among_threads.release()
            raise
        self._depth += 1

    def __exit__(self, *exc_info) -> None:
        self._depth -= 1
        try:
            if not self._depth:
                self._released.set()
                self._renewing.join()
                self._claim.discard()
        finally:
            self._among_threads.release()

    def confirm(self) -> None:
        """Raise LeaseLost if this lock is held locally but another writer has taken over the lease."""
        if self._depth and self._claims.read_json(_HOLDER) != {
            "claim": self._claim.name
        }:
            raise LeaseLost(
                f"Another writer has taken over the lease in {self._claims.uri}"
            )

    def _wait_for_turn(self) -> TempFile:
        if not (claim := self._try_claim()):
            log.info(
                "Waiting for another writer, whose claim is in %s", self._claims.uri
            )
        while not claim:
            time.sleep(random.uniform(0, _LONGEST_PAUSE_SECONDS))
            claim = self._try_claim()
        self._claims.overwrite_json(_HOLDER, {"claim": claim.name})
        return claim

    def _try_claim(self) -> TempFile | None:
        claim = TempFile(self._claims, "claim")
        if set(
            self._claims.names_changed_since(time.time() - LEASE_EXPIRY_SECONDS)
        ) <= {claim.name, _HOLDER}:
            return claim
        claim.discard()
        return None

    def _renew(self) -> None:
        while not self._released.wait(RENEWAL_SECONDS):
            try:
                self._claim.touch()
            except Py4JJavaError:
                log.warning(
                    "Could not renew the claim in %s; trying again",
                    self._claims.uri,
                    exc_info=True,
                )
