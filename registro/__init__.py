"""Back-office reporting on Spark.

Reports over bank accounts, clients, invoices, confirmations, payroll, debt
collection, access rights, memberships, appointments and stored listing pages,
written as DataFrame-to-DataFrame functions over the public PySpark API.

Layout:
    sources/    declared schemas, checked table reads, table and file sinks
    functions/  column expressions (dates, rule ladders, text cleaning)
    operators/  reusable table operators (filters, paging, mutations, calendar)
    plans/      the reports, one module per business area
    streaming/  Structured Streaming versions of the reports that follow live data
"""

__version__ = "0.1.0"
