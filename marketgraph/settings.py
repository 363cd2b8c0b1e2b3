"""Settings for the windowed counts and the live service."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Windowing:
    """Duration, slide and allowed lateness of epoch-aligned sliding event-time windows."""

    window_seconds: int = 60
    slide_seconds: int = 30
    lateness_seconds: int = 10

    def __post_init__(self) -> None:
        if not 0 < self.slide_seconds <= self.window_seconds:
            raise ValueError("the slide must be positive and no longer than the window")
        if self.lateness_seconds < 0:
            raise ValueError("the lateness bound cannot be negative")


@dataclass(frozen=True)
class Pacing:
    """Trigger and file source settings for a streaming query.

    With ``drain``, a job processes all available files in back-to-back batches and then stops.
    Otherwise it polls for new files every ``trigger_seconds``.

    A job tracks the name of every file it has read. With ``max_file_age_days``, it evicts entries
    that exceed that age relative to the latest file, and also skips new files that are that old.
    """

    files_per_batch: int = 10
    trigger_seconds: int = 5
    drain: bool = False
    max_file_age_days: int | None = None

    def __post_init__(self) -> None:
        if self.files_per_batch < 1:
            raise ValueError("a batch needs at least one file")
        if self.trigger_seconds < 0:
            raise ValueError("the trigger interval cannot be negative")
        if self.max_file_age_days is not None and self.max_file_age_days < 1:
            raise ValueError("files have to be remembered for at least a day")


@dataclass(frozen=True)
class LiveSettings:
    """Configuration of the live service, including its input, output and checkpoint locations.

    If ``checkpoint_dir`` is unset, checkpoints are stored under ``output_dir``. If ``recent_files``
    is set, the service also tracks activity across that many of the most recent files.
    """

    events_dir: str
    output_dir: str
    checkpoint_dir: str | None = None
    windowing: Windowing = Windowing()
    pacing: Pacing = Pacing()
    recent_files: int | None = None
