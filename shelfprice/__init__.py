"""Shelf-price analytics on Spark.

Turns the raw inputs of a supermarket price tracker (product table rows, daily
snapshot files, fetched sitemaps and product pages, category trees and the
refresh run log) into clean dated price panels and answers catalog, inflation
and run-log questions over them as lazy DataFrame plans.

Start with ``shelfprice.jobs`` (one function per job, reading the tables from a
folder) or compose the operators in ``shelfprice.operators``.
"""
