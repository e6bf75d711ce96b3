import sys

import pytest
from pyspark import cloudpickle

pytest.register_assert_rewrite("tests.support", "tests.expectations")

# Pickle fake models and transports by value so Python workers don't need to import the tests.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
