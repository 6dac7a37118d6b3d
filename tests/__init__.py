"""Tests for the tillweek library."""

import pytest

pytest.register_assert_rewrite("tests.support")
