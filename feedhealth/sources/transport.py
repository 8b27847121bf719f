"""Transports of the monitoring API source: HTTP, an archive of recorded responses, an outbox folder.

The source and sink talk to the API only through a transport, chosen by the
``transport`` option, so they run against the live API, against an archive
of responses recorded earlier (re-ingesting without the network), or into a
folder of posted payloads.
"""

from __future__ import annotations

import glob
import json
import os
import uuid
from dataclasses import dataclass, field


@dataclass
class Response:
    status_code: int
    body: str | None
    headers: dict = field(default_factory=dict)

    def json(self):
        return json.loads(self.body) if self.body is not None else None


#: API path of each resource.
RESOURCE_PATHS = {
    "alerts": "/api/v1/alerts",
    "flows": "/api/v1/flows",
    "entities": "/api/v1/observed-entities",
    "observations": "/api/v1/observation-types",
    "coverage": "/api/v1/dashboard/pipeline-coverage",
}
TELEMETRY_PATH = "/api/v1/telemetry/ingest"


class HttpTransport:
    """The live API over HTTPS with a bearer token (needs ``requests``)."""

    def __init__(self, url: str, token: str, timeout: float = 30):
        if not url:
            raise ValueError("option 'url' is required")
        if not token:
            raise ValueError("option 'token' is required")
        self.url, self.token, self.timeout = url.rstrip("/"), token, timeout
        self._session = None

    def _http(self):
        if self._session is None:
            import requests
            self._session = requests.Session()
        return self._session

    def get(self, resource: str, params: dict) -> Response:
        resp = self._http().get(f"{self.url}{RESOURCE_PATHS[resource]}", params=params,
                                headers={"Authorization": f"Bearer {self.token}"}, timeout=self.timeout)
        return Response(resp.status_code, resp.text, dict(resp.headers))

    def post(self, payload: dict) -> Response:
        resp = self._http().post(f"{self.url}{TELEMETRY_PATH}", json=payload,
                                 headers={"Authorization": f"Bearer {self.token}"}, timeout=self.timeout)
        return Response(resp.status_code, resp.text, dict(resp.headers))


#: Pages whose recorded responses an archive keeps in one folder.
ARCHIVE_BLOCK = 100


class ArchiveTransport:
    """Replays recorded responses: ``<root>/resource=<r>/fetch_id=<f>/block=<page div 100>/*.json`` lines.

    Each line is one recorded response ``{response_id, page, status_code,
    body}``; successive requests for a page get that page's responses in
    recorded order, so recorded 429/5xx answers are retried like live ones.
    Only the block of the page asked for is held in memory. Files right under
    ``fetch_id=<f>`` may hold any pages; they are read through for each block.
    """

    def __init__(self, root: str, fetch_id: int):
        self.root, self.fetch_id = root.rstrip("/"), int(fetch_id)
        self._held, self._pages, self._served = None, {}, {}

    def _responses(self, resource: str, page: int) -> list[dict]:
        block = page // ARCHIVE_BLOCK
        if self._held != (resource, block):
            folder = f"{self.root}/resource={resource}/fetch_id={self.fetch_id}"
            self._held, self._pages = (resource, block), {}
            for path in glob.glob(f"{folder}/*.json") + glob.glob(f"{folder}/block={block}/*.json"):
                with open(path) as fh:
                    for row in (json.loads(line) for line in fh if line.strip()):
                        if int(row["page"]) // ARCHIVE_BLOCK == block:
                            self._pages.setdefault(int(row["page"]), []).append(row)
            for rows in self._pages.values():
                rows.sort(key=lambda r: r["response_id"])
        return self._pages.get(page, [])

    def get(self, resource: str, params: dict) -> Response:
        page = int(params.get("page", 1))
        responses = self._responses(resource, page)
        if not responses:
            return Response(404, json.dumps({"error": "no recorded response"}))
        served = self._served.get((resource, page), 0)
        self._served[resource, page] = served + 1
        row = responses[min(served, len(responses) - 1)]
        body = row.get("body")
        if "started_after" in params or "started_before" in params:
            body = _window(body, params.get("started_after"), params.get("started_before"))
        return Response(int(row["status_code"]), body)

    @staticmethod
    def fetches(root: str, resource: str) -> list[int]:
        dirs = glob.glob(f"{root.rstrip('/')}/resource={resource}/fetch_id=*")
        return sorted(int(d.rsplit("=", 1)[1]) for d in dirs)


def _instant(text):
    import datetime as dt
    try:
        value = dt.datetime.fromisoformat(str(text).replace("Z", "+00:00"))
    except ValueError:
        return None
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def _window(body, after, before):
    """Keep the items of a recorded page whose started_at lies in (after, before]."""
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return body
    low, high = (_instant(after) if after else None), (_instant(before) if before else None)

    def keep(item):
        start = _instant(item.get("started_at")) if isinstance(item, dict) and item.get("started_at") else None
        return start is not None and (low is None or start > low) and (high is None or start <= high)

    if isinstance(doc, list):
        return json.dumps([i for i in doc if keep(i)])
    if isinstance(doc, dict) and isinstance(doc.get("data"), list):
        doc = dict(doc, data=[i for i in doc["data"] if keep(i)])
        return json.dumps(doc)
    return body


class OutboxTransport:
    """Writes every posted payload as one JSON file into a folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def post(self, payload: dict) -> Response:
        os.makedirs(self.root, exist_ok=True)
        name = f"{self.root}/{uuid.uuid4().hex}.json"
        tmp = name + ".tmp"
        with open(tmp, "w") as fh:
            json.dump(payload, fh)
        os.replace(tmp, name)
        return Response(200, "{}")
