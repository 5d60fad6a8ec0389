"""Exceptions raised by jobs. None of them leaves a change partially applied."""


class JobError(RuntimeError):
    """Base class for job failures that an operator can act on."""


class LoadError(JobError):
    """A batch could not be loaded, or its written rows failed validation. Bronze is unchanged."""


class NotReadyError(JobError):
    """A job requires upstream output that has not been written yet."""


class OutOfOrderError(JobError):
    """A history was already merged at a later run time, so versions would end before they begin."""


class GoldTestError(JobError):
    """A test of severity 'error' failed, so the build was not released."""


class NotConvergedError(JobError):
    """A model did not converge to the required tolerance within the iteration limit."""


class ConcurrentWriteError(JobError):
    """A conflicting write to the same table or layer was detected, so this write was not committed.

    Detection is best effort, not a lock: see `Folder.create_text` for cases where two writers can both succeed.
    """
