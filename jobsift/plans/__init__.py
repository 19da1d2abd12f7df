"""jobsift.plans"""
