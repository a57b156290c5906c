"""Registry of all built-in jobs, keyed by name."""

from __future__ import annotations

import inspect

from hostpulse.plans import (
    archive,
    detection,
    evaluation,
    features,
    messages,
    streams,
    training,
    tuning,
)
from hostpulse.plans.inputs import Job

JOBS: dict[str, Job] = {
    name: job
    for module in (
        archive,
        messages,
        features,
        detection,
        training,
        tuning,
        evaluation,
        streams,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
