"""Test data builders for dump lines and API responses. All ids, names and texts are synthetic."""

import gzip
import json
from datetime import datetime, timedelta

NOT_FOUND_BODY = '{"Response":"False","Error":"Error getting data."}'
RATE_LIMITED_BODY = '{"Response":"False","Error":"Request limit reached!"}'


def make_entity_line(entity_id, label=None, revision=None, page=None, **claims):
    """Build a dump line. `claims` maps each property to its values; None produces a statement with no value."""

    def make_statement(value):
        return {
            "mainsnak": {} if value is None else {"datavalue": {"value": value}},
            "rank": "deprecated",
        }

    entity = {
        "id": entity_id,
        "labels": {"en": {"value": label}} if label else [],
        "sitelinks": {"enwiki": {"title": page}} if page else [],
        "claims": {
            key: [*map(make_statement, values)] for key, values in claims.items()
        }
        or [],
    }
    return (
        json.dumps(
            entity | ({} if revision is None else {"lastrevid": revision}),
            ensure_ascii=False,
        )
        + ","
    )


def make_film_line(entity_id, label="Film", revision=1, **claims):
    default_claims = {
        "P345": [f"tt{entity_id}"],
        "P1258": [f"m/{entity_id}"],
        "P136": [{"id": "G1"}],
        "P577": [{"time": "+1999-03-00T00:00:00Z"}],
    }
    return make_entity_line(
        entity_id, label, revision, page=f"Page {entity_id}", **default_claims | claims
    )


def write_shard(folder, name, *lines):
    folder.mkdir(exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    (folder / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    return str(folder)


def make_ok_body(**fields):
    return json.dumps({"Response": "True", **fields})


def make_response(response_id, imdb_id, hour, body):
    fetched_at = datetime(2024, 3, 1) + timedelta(hours=hour)
    return {
        "response_id": response_id,
        "imdb_id": imdb_id,
        "fetched_at": fetched_at,
        "body": body,
    }
