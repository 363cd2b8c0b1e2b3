"""A skewed, multi-partition test graph where many low-degree vertices share a few hubs."""

import random

import pytest
