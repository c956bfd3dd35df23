"""ledgerline: a Spark-native retail sales pipeline and report library.

Raw landing lines become a bronze wide table (parsed dates, a synthetic
year, fulfilment dates, product ids), a cleaned silver table and a gold
layer of transactions, orders, customers and products.  On top of gold
sit the sales reports, a monthly trend and a k-means customer
segmentation.  Everything is expressed with DataFrame, Spark SQL and
MLlib calls so the work stays distributed.
"""

__version__ = "0.1.0"
