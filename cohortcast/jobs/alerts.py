"""Failure alerts that identify the job, step and run.

Every failure is logged to `cohortcast.alerts` at level ERROR, with `job`, `step` and `run_at`
as record fields. Attach a `WebhookHandler` to that logger to post alerts to a chat channel.
"""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from urllib import request

from cohortcast.periods import as_utc, now

LOGGER = logging.getLogger("cohortcast.alerts")
WEBHOOK_TIMEOUT_SECONDS = 10


@dataclass(frozen=True)
class Run:
    """One run of a job."""

    job: str
    run_at: datetime = field(default_factory=now)

    def report(self, step: str, error: object) -> str:
        """Send an alert and return its text."""
        run_at = as_utc(self.run_at)
        text = f"{self.job} stopped at step {step} of the run at {run_at.isoformat()}: {error}"
        LOGGER.error(text, extra={"job": self.job, "step": step, "run_at": run_at})
        return text

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Report any error inside the block and re-raise it as `JobFailed`."""
        try:
            yield
        except JobFailed:
            raise
        except Exception as error:
            raise JobFailed(self.report(name, error), self, name) from error


class JobFailed(RuntimeError):
    """Raised when a job step fails, with the original exception chained as its cause."""

    def __init__(self, text: str, run: Run, step: str):
        super().__init__(text)
        self.run = run
        self.step = step


class WebhookHandler(logging.Handler):
    """Post each alert as `{"text": ...}`, the payload most incoming chat webhooks accept.

    Webhook failures are reported on stderr and never fail the job.
    """

    def __init__(self, url: str):
        super().__init__(logging.ERROR)
        self._url = url

    def emit(self, record: logging.LogRecord) -> None:
        body = json.dumps({"text": self.format(record)}).encode()
        try:
            http_request = request.Request(
                self._url, body, {"Content-Type": "application/json"}
            )
            request.urlopen(http_request, timeout=WEBHOOK_TIMEOUT_SECONDS).close()
        except Exception:
            self.handleError(record)
