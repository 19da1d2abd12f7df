"""jobsift.sinks"""
