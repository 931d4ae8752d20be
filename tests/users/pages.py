"""Synthetic response pages for the users API."""

import json
from datetime import timedelta

from tests.odd_data import MONDAY, make_user_record


def make_page(response_id: int, pull_id: int, *users: dict, status: int = 200) -> tuple:
    """Build a ``user_responses`` row fetched ``response_id`` minutes after ``MONDAY``."""
    body = json.dumps({"users": [make_user_record(**fields) for fields in users]})
    fetched_at = MONDAY + timedelta(minutes=response_id)
    return response_id, pull_id, "https://users.test", 0, 10, fetched_at, status, body
