"""A client for the HTTP bulk API of an Elasticsearch-compatible cluster."""

import base64
import json
import ssl
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

from pyspark import cloudpickle

from daymend.errors import InvalidArgument
from daymend.operators.actions import DEFAULT_INDEX
from daymend.operators.sending import REQUEST_REFUSED, Action, Reply

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class SearchCluster:
    """Connection settings and client for a cluster. Use :meth:`send` as the sender for deliveries."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    verify_certs: bool = True
    timeout_s: float = 60.0
    index: str = DEFAULT_INDEX

    def index_exists(self) -> bool:
        """Return whether the index exists in the cluster."""
        try:
            self._call("HEAD", quote(self.index, safe=""))
        except HTTPError as error:
            if error.code == 404:
                return False
            raise
        return True

    def send(self, actions: Sequence[Action]) -> list[Reply]:
        """Send one bulk request. If the whole request is rejected, every action gets its HTTP status."""
        payload = "".join(
            f"{action['header']}\n{action['body']}\n" for action in actions
        )
        try:
            items = json.loads(self._call("POST", "_bulk", payload.encode()))["items"]
        except HTTPError as error:
            return [
                Reply(False, error.code, REQUEST_REFUSED, error.reason or None)
            ] * len(actions)
        return [_parse_reply(result) for item in items for result in item.values()]

    def _call(self, method: str, path: str, body: bytes | None = None) -> bytes:
        request = Request(f"{self.url.rstrip('/')}/{path}", body, method=method)
        request.add_header("Content-Type", "application/x-ndjson")
        if self.user:
            token = base64.b64encode(
                f"{self.user}:{self.password or ''}".encode()
            ).decode()
            request.add_unredirected_header("Authorization", f"Basic {token}")
        ssl_context = ssl.create_default_context()
        if not self.verify_certs:
            ssl_context.check_hostname, ssl_context.verify_mode = False, ssl.CERT_NONE
        with urlopen(request, timeout=self.timeout_s, context=ssl_context) as response:
            return response.read()


def _parse_reply(result: Mapping[str, Any]) -> Reply:
    error = result.get("error", {})
    status = result["status"]
    reasons = [
        cause["reason"]
        for cause in (error, error.get("caused_by", {}))
        if cause.get("reason")
    ]
    return Reply(
        200 <= status < 300,
        status,
        error.get("type"),
        ": ".join(reasons) or None,
        result.get("_id", ...),
    )


def cluster_from_environment(environment: Mapping[str, str]) -> SearchCluster:
    """Build a :class:`SearchCluster` from environment variables.

    ``ELASTIC_URL`` is required. ``ELASTIC_USER``, ``ELASTIC_PASS``, ``ELASTIC_INDEX``,
    ``ELASTIC_TIMEOUT`` (seconds), ``ELASTIC_USE_SSL`` (for a URL without a scheme) and
    ``ELASTIC_VERIFY_CERTS`` are optional. Certificates are verified unless the last is ``false``.
    """

    def parse_bool(name: str, default: bool) -> bool:
        value = environment.get(name, "").lower()
        if value not in ("", "true", "false"):
            raise InvalidArgument(f"{name} must be true or false")
        return value == "true" if value else default

    url = environment.get("ELASTIC_URL")
    if not url:
        raise InvalidArgument("ELASTIC_URL is not set")
    use_tls = parse_bool("ELASTIC_USE_SSL", False)
    if "://" not in url:
        url = f"{'https' if use_tls else 'http'}://{url}"
    if not url.startswith(("https://",) if use_tls else ("http://", "https://")):
        raise InvalidArgument(
            "ELASTIC_URL must be an http address, or https if ELASTIC_USE_SSL is true"
        )
    try:
        timeout_s = float(environment.get("ELASTIC_TIMEOUT") or SearchCluster.timeout_s)
    except ValueError:
        raise InvalidArgument("ELASTIC_TIMEOUT must be a number of seconds") from None
    return SearchCluster(
        url=url,
        user=environment.get("ELASTIC_USER"),
        password=environment.get("ELASTIC_PASS"),
        verify_certs=parse_bool("ELASTIC_VERIFY_CERTS", True),
        timeout_s=timeout_s,
        index=environment.get("ELASTIC_INDEX") or DEFAULT_INDEX,
    )
