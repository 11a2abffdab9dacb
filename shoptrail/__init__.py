"""Shoptrail: a web shop's page views, actions, orders and sign-ins as analysis-ready tables."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
