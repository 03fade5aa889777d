"""lendscope: mortgage-application analytics as Spark DataFrame jobs.

Ingest and clean yearly disclosure files, profile them, reconcile lender
identities across panel years, attach census geography, compute denial
rates by year, place, demographic group and income band, train and compare
approval models, and rank lenders for whole tables of applicants.

The scores describe past lending decisions without controls; they are for
studying disparities and are not for deciding credit.
"""

__version__ = "0.1.0"
