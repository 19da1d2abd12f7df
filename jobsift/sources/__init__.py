"""jobsift.sources"""
