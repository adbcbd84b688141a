"""costlane: shipping economics and delivery risk for marketplace orders, on Spark.

The package joins raw marketplace exports (orders, items, payments, customers,
sellers, products, zip-prefix geolocation) into one item-level fact table, then
answers questions over it as Spark DataFrame jobs:

* what each item costs to deliver and which category x customer-state
  corridors cost the most relative to price (``operators.corridors``);
* how likely an item is to be late or cancelled and which inputs drive it
  (``operators.features``, ``operators.smote``, ``operators.risk``);
* whether free shipping changed prices, by difference-in-differences
  (``operators.causal``);
* how wide monthly margin outcomes are in the worst corridors
  (``operators.margin``) and what a minimum price for free shipping would do
  (``operators.policy``).

``plans`` composes the operators into named jobs that read a folder of raw
tables; ``streaming`` keeps the stored tables current from arriving files.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Ship this package's functions (UDF bodies and their helpers) inside the
    # serialized tasks, so executors need only pyspark, numpy and pandas.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
