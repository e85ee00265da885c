"""Job entry points that take input and output locations, write results and report on the run.

Jobs write only under their given output folder and log to the `furrowcast` logger.
"""
