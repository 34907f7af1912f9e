"""HTTP GET with the retry policy of the market and weather feeds.

Three attempts; a 429 waits 5, 10, 20 s and a 5xx waits 1, 2, 4 s before
the next attempt; any other 4xx fails at once.  ``file://`` addresses
serve a local mirror of the API (a missing file reads as 404).  The sleep
function and the opener are parameters, so tests never wait or touch the
network.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request

ATTEMPTS = 3
TIMEOUT_S = 30
NO_RESPONSE = 0  # http_status recorded when no response arrived


def backoff_seconds(status: int, attempt: int) -> float | None:
    """Wait before retrying after ``status`` on attempt ``attempt`` (from 0), or None for no retry."""
    if status == 429:
        return 5.0 * (2 ** attempt)
    if 500 <= status < 600:
        return 1.0 * (2 ** attempt)
    return None


def get(url: str, timeout: float = TIMEOUT_S, attempts: int = ATTEMPTS, sleep=time.sleep,
        opener=urllib.request.urlopen) -> tuple[int, str | None, str | None]:
    """(http_status, body, error) of one request after retries."""
    status, error = NO_RESPONSE, None
    for attempt in range(attempts):
        try:
            with opener(url, timeout=timeout) as resp:
                code = getattr(resp, "status", None) or resp.getcode() or 200
                return int(code), resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as e:
            status, error = int(e.code), f"HTTP {e.code}"
        except urllib.error.URLError as e:
            if isinstance(e.reason, FileNotFoundError) or "No such file" in str(e.reason):
                return 404, None, "not found"
            return NO_RESPONSE, None, f"no response: {e.reason}"
        except FileNotFoundError:
            return 404, None, "not found"
        except OSError as e:
            return NO_RESPONSE, None, f"no response: {e}"
        wait = backoff_seconds(status, attempt)
        if wait is None:
            return status, None, error
        if attempt + 1 < attempts:
            sleep(wait)
    return status, None, f"{error} after {attempts} attempts"
