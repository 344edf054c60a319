"""DataFrame-to-DataFrame operators of the screening dataflow.

``keying`` keys records by client and quarantines malformed lines,
``fraud`` applies the first-octet rule, ``lateness`` marks records that
arrive after their window closed, ``windows`` applies the rate rule,
``alerts`` merges both rules into one alert stream and feed, ``access_log``
parses lines into typed columns, ``investigation`` follows up on alerts,
``metrics`` computes the monitoring figures and ``ordering`` numbers rows in a total
order without a single-task sort.
"""
