"""Test suite for hearthgrid."""

import pytest

pytest.register_assert_rewrite("tests.compare")
