"""Individual table build steps, each exposed as a standalone query over a folder of extracts.

To debug an output table, run a step and inspect what it keeps, drops or adds. Each step also
serves as a minimal usage example of an operator.
"""
