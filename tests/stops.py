"""Fault injection: fail a job after it writes its data but before its completion marker."""

import re
from unittest.mock import patch

from placekin.files import Folder


class Stopped(Exception):
    pass


def fail_before_marker(pattern: str):
    """Return a context manager in which creating a matching marker path raises `Stopped`."""
    original_touch = Folder.touch

    def touch_or_fail(folder, name):
        if re.search(pattern, f"{folder.path}/{name}"):
            raise Stopped(name)
        original_touch(folder, name)

    return patch.object(Folder, "touch", touch_or_fail)
