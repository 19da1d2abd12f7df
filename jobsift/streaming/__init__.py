"""jobsift.streaming"""
